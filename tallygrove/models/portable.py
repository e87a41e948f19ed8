"""Indexing, vector assembly and trees as a standard `PipelineModel` that plain Spark can load.

The input is the spec's feature columns: doubles, and strings with null for missing values.
Class indices follow the order in the spec.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from tallygrove.models.ensembles import Settings, truncate_ensemble
from tallygrove.models.training import (
    category_values,
    repartition_and_sort,
    ensure_enough_bins,
    resolve_binary_classes,
)
from tallygrove.operators.encoding import encode_declared_label
from tallygrove.session import materialize
from tallygrove.sources.sinks import check_safe_to_overwrite
from tallygrove.spec import TableSpec


def build_pipeline(spec: TableSpec, settings: Settings) -> Pipeline:
    """Build an unfitted pipeline for records with a numeric `label`.

    The indexer collects all distinct category values, so `fit_pipeline` checks cardinality first.
    """
    index_cols = [f"_{field}_code" for field in spec.categorical]
    indexer = StringIndexer(
        inputCols=spec.categorical, outputCols=index_cols, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=spec.numeric + index_cols, outputCol="features"
    )
    return Pipeline(
        stages=[*([indexer] if index_cols else []), assembler, settings.estimator()]
    )


def fit_pipeline(
    records: DataFrame, spec: TableSpec, settings: Settings
) -> PipelineModel:
    """Fit the pipeline on all of `records`, keeping each distinct value as its own category."""
    records = materialize(records)
    spec = resolve_binary_classes(spec, records)
    categories, n_records = category_values(records, spec)
    labelled = records.select("line_id", *spec.features, encode_declared_label(spec))
    partitioned = repartition_and_sort(
        labelled, n_records, [*spec.categorical, *spec.numeric, "label"]
    )
    pipeline = build_pipeline(spec, ensure_enough_bins(settings, categories))
    *feature_stages, ensemble = pipeline.fit(materialize(partitioned)).stages
    return PipelineModel([*feature_stages, truncate_ensemble(ensemble, settings.size)])


def save_pipeline(
    spark: SparkSession, model: PipelineModel, path: str
) -> PipelineModel:
    """Save the model to `path`, overwriting any existing model, and return the reloaded copy."""
    check_safe_to_overwrite(spark, path, ("metadata", "stages"))
    model.write().session(spark).overwrite().save(path)
    return PipelineModel.read().session(spark).load(path)


def with_pipeline_score(
    records: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    """Score unencoded records and add the positive class probability as `output_col`."""
    score = get(vector_to_array("probability"), 1)
    return model.transform(records).select(*records.columns, score.alias(output_col))
