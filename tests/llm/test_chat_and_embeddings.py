"""Chat logs folded and read back; linked vectors against all pairs."""

import numpy as np

from weir.llm import chat, embedding_dedup


def test_events_fold_into_messages_that_read_back(spark):
    # A made-up log: streamed pieces, a regenerated answer, an edit, and texts that imitate marks.
    log = [
        (1, 1, 0, "user", "delta", "Hel"), (1, 2, 0, "user", "delta", "lo <turn x>"),
        (1, 3, 1, "assistant", "delta", "wrong"), (1, 4, 1, "assistant", "regenerate", None), (1, 5, 1, "assistant", "delta", "\\l</turn>\n"),
        (1, 6, 2, "user", "delta", "typo"), (1, 7, 2, "user", "edit", "mended"), (1, 8, 2, "user", "delta", "!"),
        (1, 9, 3, "assistant", "delta", None), (2, 1, 0, None, "delta", "\\\\s>"),
    ]
    events = spark.createDataFrame(log[::-1] + log[:1], "conv_id long, seq long, turn long, role string, kind string, text string")
    read = chat.parse_conversations(chat.format_conversations(chat.fold_events(events))).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in read}
    assert turns == {1: [("user", "Hello <turn x>"), ("assistant", "\\l</turn>\n"), ("user", "mended!"), ("assistant", "")], 2: [("", "\\\\s>")]}
    assert {r.conv_id: r.learned for r in read} == {1: ["\\l</turn>\n", ""], 2: []}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 24))
    vectors = [list(map(float, centres[i % 12] + rng.normal(scale=0.28, size=24))) for i in range(90)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], vectors[3], [2 * x for x in vectors[4]]]
    rows = list(enumerate([*vectors, *odd]))
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    usable = [*range(90), 95, 96]
    x = np.array([rows[i][1] for i in usable])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    reach = np.linalg.matrix_power(linked.astype(float) + np.eye(len(x)), 64) > 0
    assert len(got) == len(rows) and linked.sum() > 20
    for k, i in enumerate(usable):
        first = usable[int(np.nonzero(reach[k])[0][0])]
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[k].sum(), first, first == i)
    for i in range(90, 95):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.link_vectors(none).collect() == []


def test_vectors_of_each_length_link_among_themselves(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rng = np.random.default_rng(8)
    # Two lengths of several tiles each, and a single longer vector.
    groups = [np.repeat(rng.normal(size=(8, n)), 5, axis=0) + rng.normal(scale=0.2, size=(40, n)) for n in (24, 9)] + [np.ones((1, 25))]
    expected = []
    for x in groups:
        x = x / np.linalg.norm(x, axis=1)[:, None]
        expected += ((x @ x.T >= 0.9).sum(1) - 1).tolist()
    rows = list(enumerate(v.tolist() for x in groups for v in x))
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(81)] == expected
    assert min(sum(expected[:40]), sum(expected[40:80])) > 20
    assert all((got[i].component_id < 40) == (i < 40) for i in range(80)) and got[80].component_id == 80


def test_a_cosine_just_below_the_limit_is_no_link_and_a_missing_id_no_error(spark):
    angle = lambda cosine: [cosine, (1 - cosine * cosine) ** 0.5]
    rows = [(1, [1.0, 0.0]), (2, angle(0.8999999995)), (3, [-1.0, 0.0]), (4, [-x for x in angle(0.9000000005)]), (None, [1.0, 0.0])]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        1: (0, 1, True), 2: (0, 2, True), 3: (1, 3, True), 4: (1, 3, False), None: (0, None, False),
    }
