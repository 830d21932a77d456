"""Made-up documents for the tests of the text operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus() -> list[tuple]:
    """Random texts, exact and near copies, a passage many texts share, and odd rows: null, blank, short and very long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    words = lambda n: rng.choices(vocabulary, k=n)
    texts: list[str | None] = [" ".join(words(rng.randint(30, 150))) for _ in range(30)]
    texts += texts[:6] * 3
    for text in texts[6:14]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "Changed"
        texts.append("\n".join(changed))
    passage = " ".join(words(60))
    texts += [" ".join(words(20)) + " " + passage + "\t" + " ".join(words(20)) for _ in range(8)]
    twice = " ".join(words(40))
    texts += [twice + " été " + twice, " ".join(words(9000)), None, None, "", " \n\t ", "one", "One", "a b c d", "x " * 80, "... !!"]
    return [(i * 3 + 1, text, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", None if text is None else len(text))
            for i, text in enumerate(texts)]
