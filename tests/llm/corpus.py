"""Test corpus helpers. All texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! 678",
    "It's  two   spaces,\n\nand they'll  \n go ",
    "ÉCOLE İstanbul ΟΔΟΣ é straße ﬁn",
    "日本語のテキスト 🙂🙂 \U0001f3f3\ufe0f\u200d\U0001f308",
    "no\xa0break \xa0  em \u3000wide \x85next \x1c\x1f sep\ufeff",
    "nul\x00byte and \ufffd",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endof",
    "a" * 10_001 + " " + "=" * 999 + " " * 777,
    "a very long text of many words. " * 50_000,
]

_SYLLABLES = {
    "aa": "ka ti mo ru sa ne ko shi ya".split(),
    "bb": "ber lich ung sch ein zu heit ö ver".split(),
    "cc": "жи ло ва ст но ра ми ет ко".split(),
}


def prose(rng: Random, lang: str = "aa", n_words: int = 120) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_junk_text(rng: Random, text: str) -> str:
    words = text.split()
    return rng.choice(
        [
            " ## ".join(words),
            text.upper().replace(" ", "!!! "),
            " ".join(words[:2] * len(words)),
        ]
    )


def generate_documents(count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate ``documents`` rows in three languages, every fourth one low quality, and ``labels`` for about half."""
    rng, documents, labels = Random(1), [], []
    for doc_id in range(count):
        lang = rng.choice(list(_SYLLABLES))
        text = prose(rng, lang, rng.randint(40, 200))
        text = make_junk_text(rng, text) if doc_id % 4 == 0 else text
        documents.append((doc_id, text, lang, "web", len(text)))
        if rng.random() < 0.5:
            labels.append((doc_id, int(doc_id % 4 != 0)))
    return documents, labels


def make_texts_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def evaluate_column(spark, texts, column) -> list:
    """Evaluate a column expression on each ``text`` and return the results in input order."""
    return [
        value
        for _, value in sorted(
            make_texts_df(spark, texts).select("doc_id", column).collect()
        )
    ]


def reference_component_ids(ids: list[int], edges) -> list[int]:
    """Return, for each index, the smallest id in its connected component."""
    labels, edges = list(ids), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
