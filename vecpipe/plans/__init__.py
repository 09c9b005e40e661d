"""Jobs: each reads the tables under a data folder and returns a result DataFrame.

* ``examples``: quarantine of unusable rows, the validated table, class balance,
  duplicate loads.
* ``random_fft``: features, normal-equation sums, fits (plain, two-column
  target, ridge), conditioning, held-out and training error, unlabeled scans.
* ``diagnostics``: per-class, per-writer, per-file and per-month error,
  confusion matrix, margins, misclassified rows, top-k classes, residuals.
* ``selection``: k-fold cross-validation, rectifier grid, learning curve,
  monthly incremental refits, two-block features.
* ``stored_models``: scoring with a registered model and the leaderboard.
* ``promotion``: a refitted model joins the registry when it beats the best one.
* ``forgetting``: one writer's scans leave the stored data and the model.
* ``vector_ops``: single operators applied to whole tables.
* ``ingest``: delivered CSV lines to examples and quarantine, per-file report,
  and the whole classification job.
* ``pipelines``: the ``pyspark.ml`` pipeline, fitted, saved and reloaded.
* ``approximate``: feature quantiles, sampled error, sketched least squares.
* ``standard``: the standard recipe and the source of clean examples.
"""
