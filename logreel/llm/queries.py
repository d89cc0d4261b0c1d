"""Operators of this package applied to a folder of tables.

Every function takes a session and a folder that holds ``documents`` (``doc_id``,
``text`` and more), ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``benchmark`` (``item_id``, ``text``) as Parquet, and covers whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logreel.llm import decontamination, fingerprints, language_id, near_duplicates, packing, private_data, secrets, sharding, substring_dedup, toxicity, whitening
from logreel.llm.spans import listed


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The chain over the categories that ``labels`` knows: low quality, then toxic."""
    return toxicity.train(docs, labels, {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being of low quality and toxic, and whether it is rejected as toxic."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity_chain(docs, _table(spark, folder, "labels")))
    return scored.withColumn("toxic", F.col("p_toxic") >= 0.5)


def padded_batches(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Documents in length buckets and token-budget batches, counted with a public vocabulary."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.count_tokens(_table(spark, folder, "documents"), ranks_file), F.col("n_tokens"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark items contain, and the items as a digest."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and how many other texts it is linked with."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of those with a form of their own, and all spans."""
    return _span_report(secrets.find_secrets(_table(spark, folder, "documents")), secrets.KINDS[:3])


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the strict spans, and all spans."""
    return _span_report(private_data.find_private_data(_table(spark, folder, "documents")), private_data.KINDS)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps once passages that occur earlier are removed, with a digest of the rest."""
    rest = substring_dedup.without_repeats(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("rest", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of each document and of an edited form, and how alike they and the next document's are."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in one of 16 shards of nearly equal bytes."""
    dealt = sharding.assign_shards(_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest components of all embeddings, with variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; ``held_out`` marks the others."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
