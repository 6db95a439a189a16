"""Column expressions and row filters shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_variant() -> Column:
    """Hash `text` into a join key that distinguishes different texts with the same `doc_id`."""
    return F.xxhash64(text_or_empty())


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, since other documents cannot reference them."""
    return docs.filter(F.isnotnull("doc_id"))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `doc_id` and text `variant` in `selected_keys`."""
    variant_col = unique_column_name(docs, "variant")
    join_keys = ["doc_id", variant_col]
    return (
        docs.withColumn(variant_col, text_variant())
        .join(
            selected_keys.select("doc_id", "variant").toDF(*join_keys),
            join_keys,
            "left_semi",
        )
        .dropDuplicates(join_keys)
        .select(*["`" + name.replace("`", "``") + "`" for name in docs.columns])
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest hash of `key`, independent of partitioning.

    Prefilters on the hash so that only about twice `max_rows` rows reach the final sort.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash, key).limit(max_rows)
    )
