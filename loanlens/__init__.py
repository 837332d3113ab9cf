"""loanlens: credit-risk feature engineering and default scoring on Apache Spark.

The package rolls loan-history tables (credit-bureau loans and their monthly
statuses, point-of-sale and cash loan balances, card balances and instalment
payments) up to one feature row per applicant, prepares model-ready matrices,
trains MLlib classifiers and blends their default probabilities.  Every job is
a DataFrame plan: the heavy lifting runs in Spark executors and only small
fitted statistics (vocabularies, medians, bounds, model weights) reach the
driver.
"""

__version__ = "0.1.0"
