"""Small test corpora. All texts are synthetic, including the low-quality text and licence lines."""

import os
import random
from pathlib import Path

import pytest
from pyspark import TaskContext

from lexloom.operators.joins import BROADCAST_SETTING
from tests.support import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LARGE_SCALE_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SYLLABLES = {
    "aa": "ka ri to mu ne sa lo pi",
    "bb": "sch ung ei ber keit ach tz ö",
    "cc": "ción ez ado que ña rr os í",
    "dd": "жи ва ро ст ня ки ло де",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\f\r ",
    "one",
    "  two  spaces   everywhere  ",
    "Tabs\tand\r\nline\n\n\nbreaks \n \n end\r",
    "It's they're DON'T 1234567 3.14, (a.b;c:d!e?)",
    "<s>x</s><unk> <0x41> a<|endoftext|>b  <|endoftext|> <|endoftext",
    "\N{LOWER ONE EIGHTH BLOCK}mark\N{LOWER ONE EIGHTH BLOCK} \N{LOWER ONE EIGHTH BLOCK}x",
    "\N{KELVIN SIGN}iwi İSTANBUL ΟΔΟΣ cafe\N{COMBINING ACUTE ACCENT} Straße \N{REPLACEMENT CHARACTER}",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE}  wide\x85 \nnext\N{LINE SEPARATOR}  line\x1c\x1f  end",
    "日本語のテキストには空白がない 𝐀𝐁 🧪🧪 \x00 nul",
    " " * 70 + "indented" + "\n" * 9,
    "again " * 80,
    "ab" * 3000,
]


def prose(rng, n_words, lang="aa"):
    """Generate sentences of synthetic words, in which short words tend to repeat."""
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def junk(rng, n_words, lang="aa"):
    words = prose(rng, n_words, lang).split()
    variants = [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        f"{words[0]}x " * n_words,
    ]
    return rng.choice(variants)


def fuzz_texts(seed, count):
    """Generate short fuzz inputs by concatenating random fragments of `EDGE_CASE_TEXTS`."""
    rng = random.Random(seed)
    source = "".join(EDGE_CASE_TEXTS[1:-2])
    starts = range(len(source))
    return [
        "".join(
            source[pos : pos + rng.randint(1, 6)] for pos in rng.choices(starts, k=12)
        )
        for _ in range(count)
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return local_table(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def fail_first_attempt(docs):
    """Simulate executor loss by failing each task's first attempt after it has emitted its rows unchanged."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return docs.mapInArrow(emit_then_fail, docs.schema)


def collect_ordered(df, *columns):
    """Collect the columns in doc_id order, as tuples or as scalars for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows]


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"], name))
