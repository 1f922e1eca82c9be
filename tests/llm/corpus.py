"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwood.storage.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "row",
        "place",
        "id_key",
        "text_key",
        "source_key",
        "node",
        "key",
        "group",
    ),
    *(
        "score",
        "kept",
        "size",
        "copies",
        "spans",
        "words",
        "tokens",
        "host",
        "path",
        "turns",
    ),
)
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "Ünï cödé 😀 \u00a0 wide\u2003space \x00 nul"),
    (None, "a document without an id"),
    (904, "this row is there twice, word for word"),
    (904, "this row is there twice, word for word"),
    (905, "one id with a first text"),
    (905, "and the same id with another"),
]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Independently seeded texts are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ne", "pu", "ré", "so", "tü", "va", "zi", "Bo", "Da")
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    columns = [field.split()[0] for field in schema.split(", ")]
    df = create_small_dataframe(
        spark, schema, [dict(zip(columns, row, strict=False)) for row in rows]
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a `table` from rows of doc_id, text and an optional source."""
    return table(spark, "doc_id long, text string, source string", rows)


def reference_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component by naive relabeling."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
