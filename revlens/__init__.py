"""revlens: review labelling, text modelling and service monitoring on Spark.

Modules:

* ``functions`` - Column expressions: text cleaning, features, spam rules, terms.
* ``sources``   - readers and writers for review dumps and service logs.
* ``operators`` - DataFrame-to-DataFrame building blocks (sampling, TF-IDF,
  scoring, evaluation, drift, monitoring, model runs).
* ``plans``     - runnable jobs over a folder of Parquet tables.
* ``streaming`` - Structured Streaming versions of the monitoring and scoring jobs.
"""

LABELS = ("NEGATIF", "NEUTRE", "POSITIF", "SPAM")
