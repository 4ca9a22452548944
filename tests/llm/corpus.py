"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millplan.catalog import get_equivalent_sql
from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key digest spans member fingerprint leader prediction score row count word host paths salt unit lines "
    "licence pool start ids cell part vector rank query_id is_query place kind value found "
    "lot shard packed copies phrase a l r n decoded ids_a measures"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    " Ünïcode ÀB no-break  em İ ΣΑΣ é \U0001f600 漢字 \x00\x1f\x85 end\n",
    "again " * 50,
    "x" * 30_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema, clashing=True):
    """Create a three-partition DataFrame, by default with extra columns whose names conflict with internal ones."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_columns = {
        name: F.lit(name)
        for name in CONFLICTING_COLUMNS
        if clashing and name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def make_rows_with_ids(texts):
    """Return ``(id, text)`` rows, followed by an exact duplicate of the last row and a copy with a null ID."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, rows[-1][1])]


def documents(spark, rows):
    """Create a DataFrame of document IDs and texts, with extra columns under conflicting names."""
    return table(spark, rows, "doc_id bigint, text string")


def load_sample_rows(samples_dir, table_name, scale="sf0.001"):
    """Load the rows of a sample table as dictionaries."""
    return pq.read_table(samples_dir / scale / f"{table_name}.parquet").to_pylist()


def split_words(text):
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(seed, num_words, syllables="ka lo mi ne su ta ri po"):
    """Generate ``num_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_edge_case_texts(count):
    """Generate short random texts from characters and tokens that tokenizers handle specially."""
    fragments = [
        *" \n\r\t.,'a1\x00\xa0é漢\ufffd\U0001f9ec",
        "  ",
        " the",
        "a b",
        "'s",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return [
        "".join(
            rng.choices(fragments + ["\u2581"] * (n % 9 == 0), k=rng.randint(1, 25))
        )
        for n in range(count)
    ]


def track_max_input_bytes(spark, monkeypatch, module, function_name):
    """Patch a module's function and return an accumulator of the largest array size, in bytes, that tasks pass it."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original = getattr(module, function_name)

    def wrapper(values, *args):
        max_bytes.add(values.nbytes)
        return original(values, *args)

    monkeypatch.setattr(module, function_name, wrapper)
    return max_bytes


def assert_job_matches_sql(spark, job, source, table_name):
    """Assert that a job returns the same columns, types and rows as its equivalent SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.register(table_name, pq.read_table(source / f"{table_name}.parquet"))
        expected = pa.table(connection.sql(get_equivalent_sql(job.__name__)))
    actual = job(spark, source).toArrow()
    assert len(expected) and (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
