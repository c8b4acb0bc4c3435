"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from hirelake.llm.spelling import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def variants(texts, min_length, min_count):
    """(word, form, root, n, n_near, form_n) by comparing all pairs."""
    counts, run = Counter(), ""
    for text in texts:
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                counts[run], run = counts[run] + 1, ""
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_equals_all_pairs(spark):
    # Made-up words of few letters, so that edits of all kinds and chains of forms occur.
    rng = random.Random(4)
    words = ["".join(rng.choice("abÄé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) ** 1.5 for i in range(300)], k=200)) for _ in range(40)]
    texts += [None, "", " \n", "one-two×three÷four", "a" * 5000, texts[0], texts[0]]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    for limits in ((1, 1), (3, 4)):
        got = [tuple(r) for r in spelling_variants(documents, *limits).collect()]
        assert len(got) == len(set(got)) and set(got) == variants(texts, *limits)
    assert any(form and root != form for _, form, root, *_ in got)
    assert spelling_variants(documents.limit(0)).count() == 0
