"""Builders for synthetic text and small test corpora."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row id node digest value size label score spans found sketch block host space _lane _key c0 n_words".split()


def generate_text(seed, num_words):
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñe ßo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its id."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def add_conflicting_columns(df):
    """Add string columns whose names may collide with an operator's own, plus one that needs quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def find_connected_components(num_nodes, edges):
    """Return the smallest node id in each node's connected component, using label propagation."""
    component_ids = list(range(num_nodes))
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def generate_templated_texts(num_texts, num_choices, num_fields=14, num_words=200):
    """Generate texts from one template, filling each evenly spaced field with one of ``num_choices`` words."""
    rng = random.Random(num_choices)
    template = generate_text(-num_choices, num_words).split()
    texts = []
    for _ in range(num_texts):
        for field in range(num_fields):
            template[(2 * field + 1) * num_words // (2 * num_fields)] = (
                f"entry{rng.randrange(num_choices)}"
            )
        texts.append(" ".join(template))
    return texts
