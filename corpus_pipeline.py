"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including any extra ones. Rows with a null `doc_id`
are dropped, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from spendloom import folders
from spendloom.llm.decontamination import drop_contaminated, split_items
from spendloom.llm.language_id import fit_language_model, filter_by_language
from spendloom.llm.near_duplicates import drop_near_duplicates
from spendloom.llm.packing import pack
from spendloom.llm.substrings import deduplicate_passages
from spendloom.session import new_scratch_folder, scratch_scope, ensure_parallelism
from spendloom.sources.inputs import load

END_OF_DOCUMENT = 1


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model, then drop documents with no letters or no likely language.

    A null `lang` only excludes the document from training.
    """
    docs = ensure_parallelism(docs)
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity.

    Duplicate rows are reduced to one. Texts with no words never match and are kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and drop documents left empty.

    Null and short texts are unchanged, and duplicate rows are edited identically.
    """
    return deduplicate_passages(ensure_parallelism(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), split_items(load(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents, returning one row per sequence.

    A null text produces a single end-of-document token.
    """
    return pack(ensure_parallelism(docs), END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequences.

    Each stage's output is written as Parquet under `out_dir` (or a scratch directory) and read by
    the next stage. Writes are atomic and keyed by a fingerprint of the inputs, so an interrupted
    run resumes after its last completed stage.
    """
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    run_dir = f"{out_dir or new_scratch_folder(spark)}/{folders.fingerprint(spark, *input_paths)}"
    docs = load(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        stage_path = f"{run_dir}/{stage_number}-{stage_name}"
        if not folders.exists(spark, stage_path):
            with scratch_scope():
                stage_df = stage(spark, docs, sf_dir)
                folders.write_atomically(
                    spark, stage_df.write.format("parquet"), stage_path
                )
        docs = spark.read.parquet(stage_path)
    return docs
