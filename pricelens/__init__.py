"""pricelens: price elasticity of demand for a product catalogue, as Spark jobs.

Subpackages:

* ``functions``: column expressions (numeric text parsing, rounding, scenario arithmetic);
* ``operators``: DataFrame-to-DataFrame operators (cleaning, the fit, catalogue views,
  scenarios, request scoring, data-quality reports, approximate aggregates, pooling,
  cross-price slopes, per-period estimates);
* ``sources``: tables, landed CSV files, CSV file panels, stored runs and the model card;
* ``plans``: the jobs, functions of ``(spark, folder)``;
* ``streaming``: Structured Streaming jobs.
"""
