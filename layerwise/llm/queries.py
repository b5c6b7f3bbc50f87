"""Ready-made jobs over a folder of corpus tables, one function each.

Every function takes a session and the folder that holds ``documents.parquet`` and
the other tables, works on whole tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.config import run_folder
from layerwise.llm import (
    clusters, decontaminate, fill_in_middle, language, licenses, mixing, pieces, quality, simhash, token_files, topk, url_rules,
)

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_TEXT = 2
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A stable fold number of each document, for held-out accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with family, probability and overlap."""
    docs = table(spark, folder, "documents")
    return licenses.scan_licences(docs, licenses.fit_licences(docs))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_tokens(docs: DataFrame) -> DataFrame:
    """Write token files of ``docs`` and digest what is read back from them."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, folder, tokenizer, END_OF_TEXT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return document_tokens(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes of every document."""
    return mixing.mix_report(table(spark, folder, "documents"), SOURCE_WEIGHTS)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.match_urls(table(spark, folder, "pages"), rules)


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> tuple:
    """The quality model, learnt without the labels of held-out documents."""
    return quality.fit_quality(docs, table(spark, folder, "labels").filter(fold(3) != 1))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), quality.quality_score(F.col("text"), quality_model(spark, docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    judged = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), "doc_id")
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return judged.select(
        "doc.doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    docs = table(spark, folder, "documents")
    profiles = language.fit_profiles(docs.filter(fold(5) != 0))
    found = docs.select("doc_id", (fold(5) == 0).alias("held_out"), language.predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document's fill-in-the-middle text, with digests of it and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, and how tight the clusters are."""
    assigned, found = clusters.cluster_vectors(table(spark, folder, "embeddings"))
    centroid = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    total = F.sum("inertia").over(Window.partitionBy(F.lit(0)))  # one row per centroid
    about = found.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"),
        F.sha2(centroid.cast("binary"), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def piece_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's SentencePiece ids, and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = table(spark, folder, "documents").select("doc_id", pieces.encode_pieces(F.col("text"), model, END_OF_TEXT).alias("ids"))
    written = F.array_join(F.transform("ids", lambda i: i.cast("string")), " ")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )
