"""Turn a documents table into packed training sequences, stage by stage.

Low-quality documents go first, then exact and near copies; personal data are replaced
in what is left, and the texts are tokenised and packed. Each stage reads what the one
before kept, from Parquet, so a lost executor never costs more than tasks of one stage.
All stages but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm import exact_copies, near_copies, packing, pseudonyms, rule_ensemble
from pitchlake.llm.tables import documents, staged, tokenizer_path
from pitchlake.session import RunFolder

# Texts that share this part of their word runs count as near copies.
NEAR_COPY_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return rule_ensemble.drop_rejected(spark, docs, rule_ensemble.read_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(spark, docs, NEAR_COPY_PERCENT)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data and secrets."""
    return pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; one row per piece, with its token ids."""
    return packing.packed_training_rows(spark, docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder, docs = RunFolder(spark, "corpus-pipeline"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = staged(spark, stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
