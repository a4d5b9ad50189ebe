"""Small documents and vectors with odd rows, invented for the tests."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghiklmnorstu", k=rng.randint(2, 8))) for _ in range(words))


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Distinct texts, exact and near copies, shared lines and passages, and odd rows."""
    rng = random.Random(seed)
    line, passage = "A line that many of the documents share", prose(rng, 60)
    texts = [prose(rng, rng.randint(3, 300)) for _ in range(n)]
    base = texts[0] = prose(rng, 200)
    for i in range(5, n, 10):
        texts[i] = base
        texts[i - 1] = base.replace(base.split()[i], "changed", 1)
        texts[i - 2] = f"  {line.upper()}\t\n{texts[i - 2]}\n{line}\nshort"
        texts[i - 3] += passage + " " + texts[i - 3][:50]
    texts += [None, "", " \n\t\n ", "one", "Two words", "two WORDS", "é ñ ß 漢字 " * 90, "\n\n\n", prose(rng, 20_000), "a" * 1000]
    texts += ["names of tokens:  <|endoftext|>  <|startoftext|>x<|EndOfText|>.", "<|endoftext|>"]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
