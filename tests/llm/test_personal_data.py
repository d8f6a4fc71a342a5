"""Personal data by fixed patterns and by the network. All of it here is made up for the test."""

import random
import re

import numpy as np

from tests.llm.rows import ODD_TEXTS, sentence
from tickyard.llm.chains import best_tags, marginals
from tickyard.llm.personal_data import PersonalDataTagger, find_personal_data, train_personal_data_tagger


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + 2 * int(d) // 10 for i, d in enumerate(digits[::-1])) % 10 == 0


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], ("email", "ip", "card", "phone").index(s[0])))


def rows():
    rng = random.Random(12)
    out = []
    for i in range(300):
        words = sentence(rng, rng.randint(5, 60)).split()
        if i % 3 == 0:
            card = next(c for c in (f"4{rng.randrange(10**15):015d}" for _ in iter(int, 1)) if luhn(c))
            words[len(words) // 2:2] = [rng.choice([f"{words[0]}.{i}@mail{i % 9}.example.com", card, f"10.{i % 256}.3.{i % 200}",
                                                    f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"])]
        out.append((i, " ".join(words)))
    odd = ["a@b a@b.c@d.e.f x@@y.z", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111-1111 1111 +44 20 7946 0958 +1-2", "1" * 5000, "@" * 300]
    return out + [(900 + i, t) for i, t in enumerate(odd + ODD_TEXTS)]


def test_pattern_spans_stay_and_clean_texts_have_none(spark):
    df = spark.createDataFrame(rows(), "id long, text string").repartition(3)
    model = train_personal_data_tagger(df)
    found = find_personal_data(df, model).collect()
    assert len(found) == df.count()
    for r in found:
        assert [tuple(s) for s in r.personal_data if not s.kind.endswith("_like")] == plain_spans(r.text or "")
        if r.id < 300 and r.id % 3:
            assert not r.personal_data
    new = spark.createDataFrame([(1, "an er +1 [564] 555-4526 th in")], "id long, text string")  # brackets no pattern knows
    assert [s.kind for s in find_personal_data(new, model).collect()[0].personal_data] == ["phone_like"]
    assert train_personal_data_tagger(df.limit(0)) is None
    assert find_personal_data(df.limit(0), None).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    model = PersonalDataTagger.fresh()
    for name in ("letters", "hidden", "out", "moves"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    windows, tags = rng.integers(0, 130, (3, 64)), rng.integers(0, 5, (3, 64))

    def loss():
        scores = model.run(windows)[0].astype(float)
        total = 0
        for s, y in zip(scores, tags, strict=True):
            ahead = s[0]
            for row in s[1:]:
                ahead = np.log(np.exp(ahead[:, None] + model.moves).sum(0)) + row
            total += np.log(np.exp(ahead).sum()) - s[np.arange(64), y].sum() - model.moves[y[:-1], y[1:]].sum()
        return total / 3

    for array, gradient in zip((model.letters, model.hidden, model.out, model.moves), model._gradients(windows, tags), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        array[at] += 1e-3
        more = loss()
        array[at] -= 2e-3
        assert np.isclose((more - loss()) / 2e-3, gradient[at], rtol=0.02)
        array[at] += 1e-3


def test_chain_decoding_equals_enumeration():
    rng = np.random.default_rng(3)
    scores, moves, sizes = rng.normal(size=(4, 5, 3)), rng.normal(size=(3, 3)), np.array([5, 3, 1, 4])
    chance, _ = marginals(scores, moves, sizes)
    for n, size in enumerate(sizes):
        paths = np.stack(np.meshgrid(*[np.arange(3)] * size, indexing="ij"), -1).reshape(-1, size)
        value = scores[n, np.arange(size), paths].sum(1) + moves[paths[:, :-1], paths[:, 1:]].sum(1)
        assert (best_tags(scores, moves, sizes)[n, :size] == paths[value.argmax()]).all()
        weight = np.exp(value) / np.exp(value).sum()
        assert np.allclose(chance[n, 0], [weight[paths[:, 0] == k].sum() for k in range(3)])
