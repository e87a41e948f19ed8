"""Named corpus queries. Each applies one operator to the full `documents` table in `data_dir`."""

import os
from warnings import warn

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tallygrove.llm.columns import hash_string_array
from tallygrove.llm.credentials import STRONG_RULES, scan_documents
from tallygrove.llm.decontamination import build_contamination_report
from tallygrove.llm.documents import is_held_out
from tallygrove.llm.language_model import BloomLanguageModel
from tallygrove.llm.packing import pack_documents
from tallygrove.llm.pseudonyms import pseudonymize
from tallygrove.llm.quality import PositiveUnlabelledTrainer
from tallygrove.llm.simhash import SimHashDedup
from tallygrove.llm.token_counts import UnigramVocabulary, count_tokens
from tallygrove.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainer
from tallygrove.llm.unigrams import UnigramModel
from tallygrove.sources.tables import read_repartitioned_table, read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
# Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.tallygrove.pseudonyms.secret"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `labels.toxic`, excluding the held-out 25% of IDs."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out(4, 2))
    return ToxicityTrainer().fit(
        docs, labels_df.select("doc_id", col("toxic").alias("label"))
    )


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token IDs' CRC-32."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "curve_key"),
    )


def bloom_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the Bloom filter model (`score`) and an exact
    unigram baseline (`base_score`). Both are trained on the 90% that is not `held_out`.
    """
    docs = read_repartitioned_table(spark, data_dir, "documents")
    held_out = is_held_out(10, 0)
    bloom_model = BloomLanguageModel.fit(docs.filter(~held_out))
    unigram_model = UnigramModel.fit(docs.filter(~held_out))
    baseline_df = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    scores_df = bloom_model.score(docs).dropDuplicates(["document"])
    joined_df = baseline_df.join(scores_df.hint("merge"), "document").select(
        "*", "document.doc_id"
    )
    train_tokens = lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens")
    return joined_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score` and `predicted` label (1 if `score` >= 0.3)."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    scores_df = fit_toxicity(spark, docs, data_dir).score_documents(docs)
    return _with_prediction(scores_df, is_held_out(4, 2), THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with `benchmark`: words covered and items matched."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    report_df = build_contamination_report(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return report_df.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        hash_string_array(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def viterbi_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count and unigram token count."""
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(COUNTING_TOKENIZER))
    return count_tokens(
        read_repartitioned_table(spark, data_dir, "documents"), vocabulary
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label (1 if `score` >= 0.5) and `prior`.

    The positives are documents labelled high quality and not `held_out`. No other labels are used.
    """
    trainer = PositiveUnlabelledTrainer()
    held_out = is_held_out(3, 1)
    features_df = trainer.describe(
        read_repartitioned_table(spark, data_dir, "documents")
    )
    positive_df = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    model = trainer.fit(
        features_df.join(positive_df.hint("merge"), "doc_id", "semi"), features_df
    )
    scores_df = features_df.select(
        "doc_id", model.score(col("features")).alias("score")
    )
    return _with_prediction(scores_df, held_out, 0.5).withColumn(
        "prior", lit(model.prior)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document's text using the key configured in `PSEUDONYM_KEY_CONF`."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        key = "public trial key"
        warn(
            f"anyone can undo these pseudonyms: set {PSEUDONYM_KEY_CONF}", stacklevel=2
        )
    return pseudonymize(read_repartitioned_table(spark, data_dir, "documents"), key)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = SimHashDedup().groups(
        read_repartitioned_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential `spans` as `kind:start:end`, with counts and a digest of
    the strong-rule spans and the number of spans linked to a complementary credential part.

    A strong-rule span covers the full match, so for an assignment it starts at the variable name.
    """
    strong_kinds = [rule.kind for rule in STRONG_RULES]

    def adjust_start(span: Column) -> Column:
        start = when(span.kind.isin(strong_kinds), span.match_start).otherwise(
            span.start
        )
        return span.withField("start", start)

    def format_spans(spans: Column | str) -> Column:
        sorted_spans = sort_array(transform(spans, adjust_start))
        return transform(
            sorted_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(name: str, predicate) -> Column:
        return size(F.filter("spans", predicate)).cast("bigint").alias(f"n_{name}")

    def has_kind(*kinds: str):
        return lambda span: span.kind.isin(*kinds)

    return scan_documents(
        read_repartitioned_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[count_spans(kind, has_kind(kind)) for kind in strong_kinds],
        hash_string_array(
            format_spans(F.filter("spans", has_kind(*strong_kinds)))
        ).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
        count_spans("linked", lambda span: span.is_linked),
    )


def _with_prediction(
    scores_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out, "score", predicted)
