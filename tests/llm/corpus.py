"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ne su ta ri po ve du ba ze fi go hu".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key size rank range shard slot score lang_pred kept removed spans variant piece start "
    "offset sequence_id count salt block weight words visit component_id fingerprint arc a.b"
).split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="aa", source="web"):
    n_chars = None if text is None else len(text)
    return dict(doc_id=doc_id, text=text, lang=lang, source=source, n_chars=n_chars)


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents():
    """Return rows with nulls, empty and very long texts, and duplicate texts, rows and ids."""
    duplicate_text = generate_text("twice", 60)
    return [
        make_document(-(2**63), generate_text("least", 30)),
        make_document(2**63 - 1, duplicate_text),
        make_document(1001, duplicate_text, source="books"),
        make_document(1002, None),
        make_document(1003, ""),
        make_document(1004, " \t\n\x0b\x0c\r"),
        make_document(1005, generate_text("long", 60_000), source="books"),
        make_document(
            1006, "Zölvra É é 日本語 🙂 a b \x00 it's  12\n\n<|endoftext|>" * 4
        ),
        make_document(1007, generate_text("nowhere", 40), lang=None, source=None),
        make_document(1008, generate_text("repeated", 50)),
        make_document(1008, generate_text("repeated", 50)),
        make_document(1009, generate_text("one", 35)),
        make_document(1009, generate_text("other", 45)),
        make_document(None, generate_text("nameless", 25)),
    ]


def create_docs_df(spark, rows, clashing=False):
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))
        if clashing
        else docs
    )
