"""Queries that run the corpus operators with production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.decontamination import detect_contamination
from creditloom.llm.language import LanguageModel, identify_languages
from creditloom.llm.mixing import MixSettings, allocate_copies, round_robin_weights
from creditloom.llm.ngram_scores import score_documents
from creditloom.llm.pii import DETECTED_KINDS, find_personal_data
from creditloom.llm.quality import assess_quality
from creditloom.llm.simhash import find_near_duplicates
from creditloom.llm.urls import ALLOW, BLOCK, classify_urls
from creditloom.sources.constants import create_literal_df

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
TRAINING_MIX = MixSettings(round_robin_weights([3, 1, 2]), scale=1.5, max_copies=2)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Pages whose path ends in the ID of a labelled document are training examples for the path templates.
    An example is labelled bad if that document is toxic or low quality.
    """
    pages = read_table(spark, corpus_dir, "pages")
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|$)", 1
    ).try_cast("bigint")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", is_bad.alias("is_bad")
    )
    examples = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(
        pages,
        create_literal_df(spark, URL_RULES, "host string, path string, verdict string"),
        examples,
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's base measures, quality probability and filtering decision."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assessed = assess_quality(read_table(spark, corpus_dir, "documents"))
    return assessed.select(
        "doc_id", *base_cols, "kept", "quality_probability", "objections"
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 25% of documents from training."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    allocations = allocate_copies(
        read_table(spark, corpus_dir, "documents"), TRAINING_MIX
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those found by the fixed detectors."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in DETECTED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*DETECTED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def backoff_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's score and perplexity using leave-one-out trigram counts."""
    return score_documents(read_table(spark, corpus_dir, "documents"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    return detect_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
