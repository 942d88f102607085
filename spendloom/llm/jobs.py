"""Jobs that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.chosen_path import ChosenPathConfig
from spendloom.llm.decontamination import RetrievalConfig, find_leaks, split_items
from spendloom.llm.katz import KatzConfig, fit_and_score
from spendloom.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from spendloom.llm.licenses import scan_licenses
from spendloom.llm.near_duplicates import find_near_duplicates
from spendloom.llm.neighbours import IndexConfig, build_index, nearest_neighbours
from spendloom.llm.packing import PackingConfig, pack
from spendloom.llm.substrings import remove_duplicate_substrings
from spendloom.llm.token_files import read_documents, write_token_files
from spendloom.llm.tokenizing import tokenize
from spendloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from spendloom.session import new_scratch_folder, ensure_parallelism
from spendloom.sources.inputs import load

__all__ = [
    "benchmark_leaks",
    "embedding_neighbours",
    "huffman_token_files",
    "katz_scores",
    "language_predictions",
    "license_report",
    "near_duplicate_groups",
    "packed_pieces",
    "repeated_passages",
    "url_verdicts",
]

SITE_RULES = (
    UrlRule.for_site(ALLOW, "org"),
    UrlRule.for_site(BLOCK, "example.org", "/es/"),
    UrlRule.for_site(BLOCK, "example.org", "/en/1"),
    UrlRule.for_site(ALLOW, "com", "/fr/"),
    UrlRule.for_site(BLOCK, "com", "/de/"),
)
# Hosts and paths that rarely contain useful text: spam, gambling, adult sites, logins, downloads.
JUNK_GLOBS = (
    *(f"*{word}*/*" for word in ("spam", "pills", "casino", "porn", "warez")),
    *(f"*/{folder}/*" for folder in ("wp-admin", "cgi-bin", "login", "cart")),
    *(f"*/*.{extension}" for extension in ("exe", "apk", "zip", "iso")),
)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load(spark, data_dir, "documents"))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read back a summary per document.

    The end-of-document token id is 0. `ids_crc32` is the checksum of a document's ids as 32-bit
    integers. Files are written to the new directory `corpus_dir`, or to scratch space by default.
    """
    corpus_dir = corpus_dir or new_scratch_folder(spark)
    write_token_files(
        tokenize(_load_documents(spark, data_dir), 0, tokenizer_file), corpus_dir
    )
    return read_documents(spark, corpus_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    *,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Find documents contaminated with benchmark items, and report the overlap for each item."""
    items = split_items(load(spark, data_dir, "benchmark"))
    return find_leaks(_load_documents(spark, data_dir), items, retrieval)


def language_predictions(
    spark: SparkSession, data_dir: str, *, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Predict the language of every document. One of five folds is `held_out` from training."""
    docs = _load_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    model = fit_language_model(docs.filter(~is_held_out), training)
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    join: ChosenPathConfig = ChosenPathConfig(shingle_words=4),
) -> DataFrame:
    """Assign every document to a near-duplicate cluster, and flag one per cluster to keep."""
    return find_near_duplicates(_load_documents(spark, data_dir), join)


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Count the words in each document that duplicate a passage from an earlier document.

    `kept_sha256` is the digest of the remaining words, joined by single spaces.
    """
    normalised_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_substrings(_load_documents(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tiers: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and return the location of each document piece.

    The end-of-document token id is 1. `ids_crc32` is the checksum of the piece's ids as stored in
    its sequence.
    """
    sequences = pack(_load_documents(spark, data_dir), 1, tiers, tokenizer_file)
    first_byte = (4 * F.col("offset") + 1).cast("int")
    num_bytes = (4 * F.col("length")).cast("int")
    checksum = F.crc32(F.substring("ids", first_byte, num_bytes)).alias("ids_crc32")
    return sequences.select(
        "sequence_id", "context", "step_id", "ids", F.inline("pieces")
    ).select(
        *("doc_id", "start", "length", checksum, "doc_tokens"),
        *("sequence_id", "offset", "context", "step_id"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, forests: IndexConfig = IndexConfig()
) -> DataFrame:
    """Index all embeddings, and find the nearest neighbours of those with ids divisible by 100."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return nearest_neighbours(build_index(vectors, forests), queries, forests)


def katz_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    katz: KatzConfig = KatzConfig(),
) -> DataFrame:
    """Score every document with a Katz model. One of seven folds is `held_out` from training.

    The model is written to the new directory `model_dir`, or to scratch space by default.
    """
    docs = _load_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, 7)
    model, scores = fit_and_score(
        docs, ~is_held_out, model_dir or new_scratch_folder(spark), katz
    )
    return scores.select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, and classify how restrictive they are."""
    return scan_licenses(_load_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page based on its URL.

    The longest site `rule` that matches the raw URL takes precedence. If none matches, the page is
    blocked when its fully canonicalised URL matches a `junk_pattern`.
    """
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    screened = apply_url_rules(pages, [UrlRule(BLOCK, glob) for glob in JUNK_GLOBS])
    screened = screened.withColumnsRenamed(
        {"rule": "junk_pattern", "verdict": "screening"}
    )
    verdict = F.when(F.col("rule").isNull(), F.col("screening")).otherwise(
        F.col("verdict")
    )
    return apply_url_rules(screened, SITE_RULES, as_written=True).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "junk_pattern"
    )
