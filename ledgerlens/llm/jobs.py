"""Ready jobs over a folder of tables. Each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import filter_audit, manifest
from ledgerlens.llm.decontamination import find_benchmark_words, is_contaminated
from ledgerlens.llm.exact_search import best_matches
from ledgerlens.llm.jaccard_join import group_alike
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.pseudonyms import replace_personal
from ledgerlens.llm.quality_rules import score_quality
from ledgerlens.llm.storage import stored
from ledgerlens.llm.suffix_dedup import remove_repeats
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import token_file_index, write_token_files
from ledgerlens.llm.url_filter import ALLOW, BLOCK, HostRule, judge_urls
from ledgerlens.llm.vector_search import nearest_vectors
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import read_table

HOST_RULES = (
    HostRule(ALLOW, "com"), HostRule(BLOCK, "example.com", "/en/"), HostRule(ALLOW, "www.example.com", "/en/"),
    HostRule(BLOCK, "net", "/es/"), HostRule(BLOCK, "net", "/fr/"),
)
TOKEN_LIMIT = 4096
GOOD_SCORE = 0.7
END_ID = 1


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once in the corpus."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages may be used, by their address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), HOST_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_weight")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def personal_data_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return replace_personal(read_table(spark, tables_dir, "documents"), key="documents")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, and how much of each document fits the context of a model."""
    counted = count_tokens(read_table(spark, tables_dir, "documents"), "doc_id", "text", TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fits_chars")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among the documents."""
    return group_alike(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and report what the files hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, "doc_id", "text", END_ID)
    return token_file_index(spark, path, "doc_id")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of all documents, and whether the proofs notice changed texts.

    Every fifth document, by a hash of its id, is checked with its capital letters
    made small, as if it had been changed after the manifest was built.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), manifest.digest_of(*fields).alias("digest"), *fields)
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = docs.withColumn("text", F.when(is_changed, F.translate("text", ascii_uppercase, ascii_lowercase)))
    leaves = changed.select("tree", "id", "digest", F.when(is_changed, manifest.digest_of(*fields)).alias("changed"))
    proofs = manifest.prove_rows(leaves)
    folded = proofs.select(
        F.col("leaf.id").alias("doc_id"), F.col("leaf.digest").alias("leaf"), "subroot", "root",
        F.sha2(manifest.siblings_text("path"), 256).alias("proof_sha256"),
        manifest.fold_up(F.coalesce("leaf.changed", "leaf.digest"), "path").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def best_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner products for every fiftieth vector."""
    found = best_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order.

    A: fewer than 200 words; B: less than half of the words are different; C: more
    than 3 % capital letters; D: any of ``#$%&*|``; E: the text of a smaller id.
    """
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    n_words, capitals = F.size("words"), F.regexp_count("text", F.lit("[A-Z]"))
    judged = read_table(spark, tables_dir, "documents").select("doc_id", "lang", text.alias("text")).withColumn(
        "words", filter_audit.split_words(F.col("text"))).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2("text", 256).alias("content"),
        (n_words < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("B"),
        (100 * capitals > 3 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D"))
    rows = stored(judged.join(labels, "doc_id", "left"), "judged-texts")
    failing = {name: rows.where(name) for name in "ABCD"} | {"E": filter_audit.later_copies(rows, "doc_id", "content")}
    return filter_audit.audit_filters(rows, failing, "row", "part", {"good": "good_lost", "toxic": "toxic_lost"})
