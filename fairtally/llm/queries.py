"""Predefined corpus reports over a data directory; each takes ``(spark, data_dir)``.

A report selects the input tables and arguments for an operator and summarizes its output as
lengths and digests. Where a report can be expressed in plain SQL, ``sql/<report>.sql`` holds the
equivalent DuckDB query.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality, toxic)``,
``pages (page_id, url)`` and ``embeddings (vec_id, embedding, label)``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, sha2

from fairtally.llm import divergence
from fairtally.llm.bpe import encode_texts
from fairtally.llm.embedding_dedup import cluster_embeddings
from fairtally.llm.exact_dedup import find_exact_duplicates, normalised_text
from fairtally.llm.line_dedup import LineDedupConfig, drop_repeated_lines
from fairtally.llm.packing import pack_sequences, explode_sequence_pieces
from fairtally.llm.passages import PassageSearchConfig, find_repeated_passages
from fairtally.llm.plans.ids import select_id_and_text
from fairtally.llm.sharding import assign_shards
from fairtally.llm.simhash import find_simhash_groups
from fairtally.llm.token_files import read_token_files, write_token_files
from fairtally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fairtally.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, url_path
from fairtally.plans.joins import lookup_join
from fairtally.plans.staging import new_scratch_path, snapshot

# Documents scoring at or above this threshold are classified as toxic.
TOXIC_FROM = 0.7

# Hold out a third of the labels from training to evaluate the model's scores.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"

SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
PASSAGE_SEARCH = PassageSearchConfig()
PACKING_PARAMS = {"tokenizer_file": "byte_bpe_50k.json", "end_id": 1, "length": 2048}

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single file because it may have only one row group."""
    docs = read(spark, data_dir, "documents")
    if len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def get_report_sql(report: str) -> str:
    """Return the SQL statement for a report."""
    return files(__package__).joinpath(f"sql/{report}.sql").read_text(encoding="utf-8")


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level tokens and return each piece's position."""
    return explode_sequence_pieces(pack_sequences(docs, **PACKING_PARAMS))


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus so that every sequence matches the overall source mixture."""
    return build_packing_index(documents(spark, data_dir)).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    encoded_df = encode_texts(
        documents(spark, data_dir), "byte_bpe_50k.tiktoken", round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards with balanced row counts and return the manifest."""
    return assign_shards(
        select_id_and_text(read(spark, data_dir, "documents")), shards=8
    ).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words that exactly or nearly duplicate one in an earlier document."""
    return find_repeated_passages(documents(spark, data_dir), PASSAGE_SEARCH)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    train_labels = read(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored_df = score_toxicity(
        documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", expr(f"{HOLDOUT_PREDICATE} AS held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by ``URL_RULES``, falling back to its host's URL templates.

    The last number in the path is the page's document id. A page is labelled bad if that
    document is labelled toxic or low quality, and good if its labels indicate neither.
    """
    doc_id = regexp_extract(url_path(), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1).try_cast(
        "bigint"
    )
    pages = read(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        read(spark, data_dir, "labels").filter("doc_id IS NOT NULL").groupBy("doc_id")
    )
    doc_labels = snapshot(labels.agg(expr("bool_or(toxic = 1 OR quality = 0) AS bad")))
    classified_df = classify_urls(
        lookup_join(pages, doc_labels, ["doc_id"], "left"), URL_RULES
    )
    return classified_df.drop("url", "doc_id", "bad")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes over four-word shingles are within Hamming distance 4."""
    groups = find_simhash_groups(documents(spark, data_dir), **SIMHASH_PARAMS)
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return cluster_embeddings(
        read(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and return a document index."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read(spark, data_dir, "documents"), output_dir, "word_bpe_49k.json", end_id=2
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and include each normalised text's digest."""
    digest = sha2(normalised_text(), 256)
    docs = read(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source in a language, rank the other sources and its top 50 overrepresented terms."""
    return divergence.source_divergence(documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by 5+ documents from all but the last, and hash the remaining text."""
    config = LineDedupConfig(min_chars=40, min_docs=5, keep="last")
    deduped_df = drop_repeated_lines(
        select_id_and_text(documents(spark, data_dir)), config
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
