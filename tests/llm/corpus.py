"""Small test corpora and helpers. All texts defined here are synthetic."""

import os
import random
import re
import string
import zlib

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "en": "th he in er ing ly wh sh ble".split(),
    "de": "sch ung keit ä ö ß ein lich tz".split(),
    "el": "κα λο πο τη ος μα ρι νε θε".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  12 345 ... 6 ",
    "a b a b a b a\na b\n\na b\n \n \n",
    "Élan ÉLAN élan non breaking\x1cword\x85next line",
    "漢字かな交じり文 🙂🙂 é ́x\x00nul",
    "#*$%&|<> a|b <|endoftext|> ▁marked▁ it's",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        word_count = min(words, rng.randint(6, 14))
        sentence_words = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(word_count)
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + "." + rng.choice("  \n")
        )
        words -= word_count
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text. The seed selects symbol noise, all caps, pipe separators or repetition."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    return table(spark, DOCUMENTS_SCHEMA, *rows).repartition(partitions)


def sample(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def connect_sample_database(scale: str = "sf0.001") -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dir(scale)}/documents.parquet'"
    )
    return connection


def assign_fold(key: int) -> int:
    return zlib.crc32(str(key).encode()) % 5


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
