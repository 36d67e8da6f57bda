import random

from shoplens.llm.line_dedup import remove_repeated_lines


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows, near_from=7):
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = line.encode().split()
            known = len(words) >= 1 and any(
                words == w or len(words) >= near_from and near(words, w) for w in seen
            )
            kept += [] if known else [line]
            seen.append(words)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_matches_brute_force(make_documents):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(50)}" for _ in range(rng.choice([1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 30]))] for _ in range(40)]
    base.append(["a", "b"] * 8)
    rows = [(900, None), (901, ""), (902, "\n\n"), (903, " a  b\tc\r\na b c"), (904, "\n".join("x y z " + str(i % 7) for i in range(999)))]
    for i in range(160):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randrange(2)] = [f"n{rng.randrange(9)}"] * rng.randrange(2)
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines)))
    rng.shuffle(rows)
    got = {r.doc_id: r for r in remove_repeated_lines(make_documents(rows)).collect()}
    assert {d: r.text for d, r in got.items()} == expected(rows)
    assert all(r.lang == "en" and r.key == "k" for r in got.values())
    assert got[904].n_removed == 992 and got[904].n_lines == 999


def test_odd_rows(make_documents):
    documents = make_documents([(None, "a b c\na b c"), (3, "a b c\nd"), (3, "a b c\nd"), (5, "a b c")])
    rows = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(documents).collect())
    assert rows[0] == (0, "a b c\na b c") and rows[-1] == (5, "")
    assert remove_repeated_lines(documents.limit(0)).count() == 0


def test_short_lines_repeat_too(make_documents):
    documents = make_documents([(1, "Menu\n\nRead more\nMenu"), (2, "Read  more\n\nMenu\nnew")])
    assert {r.doc_id: r.text for r in remove_repeated_lines(documents).collect()} == {1: "Menu\n\nRead more", 2: "\nnew"}


def test_rows_of_few_repeated_words(make_documents):
    rng = random.Random(1)
    table = [" ".join(rng.choices(["yes", "no"], k=rng.choice([12, 13]))) for _ in range(400)]
    rows = [(i, "\n".join(table[i : i + 20])) for i in range(0, 400, 20)]
    assert {r.doc_id: r.text for r in remove_repeated_lines(make_documents(rows)).collect()} == expected(rows)


def test_near_copy_of_a_line_one_word_below_the_bound(make_documents):
    documents = make_documents([(1, "a b c d e f"), (2, "a b c d x e f"), (3, "a b c d e y"), (4, "a b c d x e")])
    kept = remove_repeated_lines(documents, near_min_words=7).where("n_removed = 0")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
