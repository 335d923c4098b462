"""Helpers for building small test corpora. All languages and texts are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DOCUMENT_COLUMNS = [column.split()[0] for column in DOCUMENT_SCHEMA.split(",")]

SYLLABLES = {
    "aa": "the ing er an on re ed st wh ou".split(),
    "bb": "sch ung ei ch ver ü keit ä zu pf".split(),
    "cc": "ción os la que ñ ado í ez ta rr".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "it's  blanks,\r\n\r\n a\N{NO-BREAK SPACE} wide\N{EM SPACE} one... 12.5% <|endoftext|> 🙂 ",
]


def generate_text(rng, n_words, lang="aa"):
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_mixed_documents():
    """Generate documents in three languages from four skewed sources.

    Includes exact duplicates, near-duplicates and edge-case texts.
    """
    rng = random.Random(0)
    langs = rng.choices(list(SYLLABLES), k=260)
    labelled = [
        (generate_text(rng, rng.randint(30, 150), lang), lang) for lang in langs
    ]
    labelled += [
        (apply_random_edits(rng, text, rng.randrange(4)), lang)
        for text, lang in labelled[:60]
    ]
    labelled += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (generate_text(rng, 5000), "aa")
    ]
    sources = rng.choices(["web", "books", "Code", None], [6, 2, 1, 1], k=len(labelled))
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, ((text, lang), source) in enumerate(zip(labelled, sources))
    ]


def create_df(spark, rows, schema_ddl="doc_id long, text string"):
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.coalesce(3)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in names])


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        parent[max(find_root(a), find_root(b))] = min(find_root(a), find_root(b))
    return {node: find_root(node) for node in nodes}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.execute(sql).fetchall())
