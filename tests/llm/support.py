"""Small test corpora and brute-force reference helpers. All generated text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a b c",
    "İß😀 \u00a0\u2028 \x00 ▁",
    "w" * 70_000,
]
CONFLICTING_COLUMN_NAMES = (
    "id score kept component_id size shard slot key range spans blob row label tile ids "
    "fingerprint lang_pred offset length start _0 _row"
).split()
_SYLLABLES = {
    "en": "the ing er tion sh ou and wh".split(),
    "de": "sch ung keit ein ü ver lich ß".split(),
    "es": "ción ll ñ que os ar ía mente".split(),
}


def make_df(spark, schema, rows):
    """Create a DataFrame from rows. `schema` maps column names to Arrow types."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(arrow_table)


def make_documents_df(spark, texts, ids=None, langs=None):
    """Create a corpus DataFrame with extra columns whose names collide with operator columns."""
    ids = ids or range(len(texts))
    langs = langs or [None] * len(texts)
    schema = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    extra_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    extra_columns |= dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "dotted.name"], lit("extra")
    )
    return make_df(spark, schema, zip(ids, texts, langs)).withColumns(extra_columns)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def unpack_sequences(output_dir):
    """Reconstruct each document's token ids from the packed sequences in `output_dir`."""
    sequences = {
        row["sequence_id"]: row["ids"] for row in table(output_dir, "sequences")
    }
    ids_by_doc = {}
    for piece in sorted(table(output_dir, "pieces"), key=lambda piece: piece["start"]):
        piece_ids = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        ids_by_doc.setdefault(piece["doc_id"], []).extend(piece_ids)
    return ids_by_doc


def generate_text(num_words, seed, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text, num_changes, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def to_sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to a list of tuples in null-safe sorted order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
