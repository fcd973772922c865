"""Vector operators against all pairs, and main text on pages that the model has not seen."""

import numpy as np
from pyspark.sql import functions as F

from callspark.llm import similar_vectors
from callspark.llm.example_pages import example_pages
from callspark.llm.main_text import fit_main_text, main_text
from callspark.llm.nearest import nearest
from callspark.llm.page_blocks import split_page

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(spark):
    r = np.random.default_rng(6)
    x = r.normal(size=(400, 16))
    x[200:300] = x[:100] + r.normal(size=(100, 16)) * 0.15
    x[300:320] = x[5]
    x = x.astype("f4").astype(float)
    label = [int(i) for i in np.arange(400) % 2]
    label[200:300] = label[:100]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, x[5].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return spark.createDataFrame(rows + odd, SCHEMA), unit, np.array(label)


def test_nearest_finds_most_true_neighbours(spark):
    vectors, x, _ = _vectors(spark)
    found = nearest(vectors.where("vec_id < 400"), vectors.where("vec_id % 10 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 400, 10):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id))
        assert np.allclose([r.score for r in mine], [x[q] @ x[r.vec_id] for r in mine])
        order = np.lexsort((np.arange(400), -np.round(x @ x[q], 12)))
        hits += len({r.vec_id for r in mine} & set(order[order != q][:5].tolist()))
    assert hits >= 0.9 * 200
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_a_vector_of_another_width_leaves_the_rest_alone(spark):
    vectors, _, _ = _vectors(spark)
    cut = F.when(F.col("vec_id") == 0, F.slice("embedding", 1, 7)).otherwise(F.col("embedding"))
    short = vectors.withColumn("embedding", cut)
    asked = vectors.where("vec_id % 100 = 10")
    found = nearest(short, asked)
    assert found.count() == 4 * 5 and found.where("vec_id = 0").count() == 0
    linked = {r.vec_id: r.n_links for r in similar_vectors.similar_vectors(short).collect()}
    assert linked[0] == 0 and linked[5] >= 10


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    vectors, x, label = _vectors(spark)
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(400)
    for _ in range(400):
        group = np.minimum(group, np.where(linked, group, 400).min(1))
    for rows in (30_000, 40):
        monkeypatch.setattr(similar_vectors, "TILE_ROWS", rows)
        found = {r.vec_id: r for r in similar_vectors.similar_vectors(vectors).collect()}
        assert [found[i].n_links for i in range(405)] == [*linked.sum(1), 0, 0, 0, 0, 0]
        assert [found[i].component_id for i in range(405)] == [*group, 400, 401, 402, 403, 404]
    assert similar_vectors.similar_vectors(vectors.limit(0)).count() == 0


def test_main_text_of_unseen_pages(spark):
    model = fit_main_text(example_pages())
    pages = list(example_pages(100, seed=8))
    assert sum(model.extract(html) == text for html, text in pages) >= 85
    # A made-up page with white space, references and an unclosed paragraph.
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>Some  longer\n text<br>that goes on.<p>More of it here.</article><footer>&copy; us</footer>"
    odd = spark.createDataFrame([(page,), (None,), ("",)], "html string")
    assert [r[0] for r in odd.select(main_text(model)("html")).collect()] == ["A & B\nSome longer text that goes on.\nMore of it here.", "", ""]


def test_markup_and_form_fields_are_not_text():
    # Made-up pages with odd declarations, form controls, and markup that never ends.
    for page, text in (
        ("<p>One<![foo[x]]></p><![ x]><p>Two", ["One", "Two"]),
        ("<![if !IE]><p>One</p><![endif]><!DOCTYPE", ["One"]),
        ("<p>One</p><textarea>typed</textarea><select><option>A<option>B</select><button>Send</button><p>Two", ["One", "Two"]),
        ("<p>One</p><!-- never <b>closed</b> <p>Two", ["One"]),
        ("<p>One</p><a href='x", ["One"]),
        ("<p>1 < 2 & 3 <", ["1 < 2 & 3 <"]),
    ):
        assert [b.text for b in split_page(page)] == text, page


def test_a_head_ends_without_its_closing_tag():
    # Made-up pages; the closing tag of a head is optional.
    start = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><noscript><img src=x></noscript><script>s()</script>"
    for rest in ("<body><p>Text", "</head><body><p>Text", "<p>Text", "\n<a href=x>Text</a>", "\nText"):
        assert [b.text for b in split_page(start + rest)] == ["Text"], rest
