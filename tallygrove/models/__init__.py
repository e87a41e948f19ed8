"""Fitting, tuning and inspecting tree ensembles with `pyspark.ml`."""
