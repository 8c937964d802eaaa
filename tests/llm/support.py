"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

from clickweir.llm.vocabulary import DEFAULT_FILE
from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """text_hash kept digest rows content listed_id listed_hash score threshold language calibrated node block
    component_id ids length piece row rank scan ahead _bucket""".split()


def generate_text(seed, num_words):
    """Generate deterministic text made of `num_words` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "né", "su", "ta", "vo", "ze"], k=4))
        for _ in range(num_words)
    )


def create_documents_df(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*",
        *[
            f"'own' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ],
    )


@cache
def library_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def reference_token_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_components_and_degrees(node_ids, edges):
    """Return `{node ID: (smallest ID in its connected component, degree)}`."""
    neighbours = {node: set() for node in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(node_ids):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in node_ids}
