"""fieldspark: Spark-native cleaning, warehousing and fraud analytics.

Two families of jobs are built from the same reusable DataFrame operators:

* a farm sensor warehouse that cleans seven raw text feeds into staging
  frames, a star schema of five dimensions and three facts, and a set of
  declarative data-quality checks;
* a payment fraud study that profiles raw payment records, labels
  duplicated transaction ids, bins and encodes features, and trains and
  evaluates a boosted-tree classifier.

Operators live in :mod:`fieldspark.operators` and
:mod:`fieldspark.functions`, readers and writers in
:mod:`fieldspark.sources`, the composed pipelines and runnable jobs in
:mod:`fieldspark.plans`, and the incremental versions in
:mod:`fieldspark.streaming`.
"""

__version__ = "0.1.0"
