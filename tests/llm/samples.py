"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanloom import catalog
from loanloom.llm.tokenization import resolve_vocabulary_path
from loanloom.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "Two words",
    "  padded   and\n\n broken\r\n\tlines \n",
    "ÄÖÜ İstanbul ΟΔΟΣ straße é ﬁn",
    "no break    wide　 \u0085next \x1cunit",
    "中文没有空格。日本語も 😀 𐍈",
    "nul\x00inside, it's  we'll 's\n's 3.14 1,000! a.b,c;d",
    "before <|endoftext|> and <s> after",
    "aaaaaaa abababab " + " " * 47 + "=" * 70,
    "z" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "variant digest member holder fingerprint cleaned found bounds anchor start end rank row lane "
    "count base turn score verdict toxic ids n_words shared row_key word code shard payload "
    "original offset size value path"
).split()


def documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts (assigned ids from 0) or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def make_distinct_documents(spark: SparkSession, count: int) -> DataFrame:
    """Create `count` distinct single-word documents."""
    return spark.range(count).selectExpr("id AS doc_id", "concat('word', id) AS text")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate `num_words` random words from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(job: catalog.Job, data_dir: str) -> list[tuple]:
    """Run a job's reference SQL on the documents in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(catalog.load_expected_sql(job)).fetchall())


def get_reference_token_ids(
    vocabulary_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text with the reference tokenizer and append `end_id`."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary_name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]
