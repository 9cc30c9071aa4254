"""Small test corpora and helpers. All texts, including any personal data, are synthetic."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardgrid.llm.queries import DOCUMENTS_SCHEMA
from hazardgrid.runtime import create_small_table

SYLLABLES = {
    "aa": "ka lo mi ne su ta vi ro pe la kin mo".split(),
    "bb": "sch ung ber tz ein ö ach ver ü pf heit ge".split(),
    "cc": "да по ни ко ст ра ве ли мо ш ты зе".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "a",
    "  two  spaces   and\ttabs\n\n",
    "It's 12345, isn't it?!... WE'LL see",
    "é Å ΟΔΟΣ İstanbul ǅ ﬁ 각 ß",
    "漢字かな 😀👩\u200d👩\u200d👧 \U0010fffd \U0001e4d0",
    "\x00nul\x1c\x85\xa0\u2028\u3000 \ufeff\ufffd\uffff",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41> ▁mark▁",
    " " * 70 + "x" + "=" * 300,
    "again\nagain\nagain\n \n \nagain",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=120, language="aa"):
    """Generate sentences and lines of random pseudo-words."""
    rng = random.Random(f"{seed} {language}")
    text = ""
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        text += word.capitalize() if text[-2:] in ("", ". ", ".\n") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
    return text.strip()


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples. Omitted columns are null."""
    return create_small_table(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def make_documents_df(spark, texts):
    return make_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in ("odd.name", "_values", *names)}
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
