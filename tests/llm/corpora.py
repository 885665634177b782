"""Small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """bundle checksum term lane tokens seed position item start fingerprint component_id node root n_words
    n_removed others has_text row queue draw ids score kept is_good is_bad quality toxic listed_id _lane""".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_prose(seed, num_words, vocabulary=5_000):
    """Generate `num_words` random words, with a period and newline after every twelfth word."""
    rng = random.Random(seed)
    random_words = (
        "".join("bcdfghaeio"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(random_words)
    ).rstrip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "ÉCOLE école İstanbul ΟΔΥΣΣΕΥΣ é 日本語 😀 no break  next\u0085   line\x1c \x00 end",
    ),
    (
        7,
        "it's <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12,345.6 isn't.'s  two  spaces \n\n",
    ),
    (8, generate_prose(8, 30_000)),
    (9, "x" * 20_000),
    (10, generate_prose(10, 120)),
    (10, generate_prose(10, 120)),
    (11, generate_prose(10, 120)),
    (12, generate_prose(12, 70)),
    (12, generate_prose(13, 70)),
    (None, generate_prose(10, 120)),
    (None, None),
    (-(2**62), "again " * 200),
    (2**62, "again\n" * 60),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from `(doc_id, text[, source])` rows, filling other fields with null and adding conflicting columns."""
    full_rows = [
        (row[0], row[1], None, row[2] if row[2:] else None, None) for row in rows
    ]
    extra_cols = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        make_df(spark, DOCUMENTS_SCHEMA, full_rows)
        .repartition(num_partitions)
        .selectExpr("*", *extra_cols)
    )


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
