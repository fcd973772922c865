"""Made-up labelled web pages that a main-text model can learn from.

They differ in layout, in the names of their parts, and in where side matter stands. Their
words are random letters, so that a model learns from structure and not from a language.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div class="post entry">', '<div id="story">', '<section class="article body">', "<div>"]
#: Class names of side matter, which may stand in any kind of element.
SIDE_NAMES = (
    "ad ads advert advertisement sponsored promo banner notice alert cookie consent popup modal newsletter subscribe "
    "sidebar widget related recommended share social breadcrumb breadcrumbs menu nav navigation navbar pagination toolbar "
    "header masthead footer copyright legal login search form comment comments reply replies respond discussion disclaimer"
).split()
MENUS = ["nav", "header", "footer", "aside"]


def _words(r: random.Random, least: int, most: int) -> str:
    words = ("".join(r.choice("aeioulnrstdmbk") for _ in range(r.randint(1, 9))) for _ in range(r.randint(least, most)))
    return " ".join(words).capitalize() + r.choice(["", ".", ".", ".", "!", "?"])


def _side(r: random.Random) -> str:
    kind = r.random()
    if kind < 0.35:
        tag = r.choice(MENUS)
        name = ""
    else:
        tag = r.choice(["div", "div", "section", "aside", "ul", "p", "article"])
        name = f' {r.choice(["class", "class", "id"])}="{r.choice(SIDE_NAMES)}"'
    if kind > 0.92:
        tag, name = "form", ""
        body = f"<label>{_words(r, 1, 3)}</label><input><button>{_words(r, 1, 2)}</button>"
    elif tag == "ul" or r.random() < 0.3:
        items = "".join(f'<li><a href="#">{_words(r, 1, 3)}</a></li>' for _ in range(r.randint(2, 8)))
        body = items if tag == "ul" else f"<ul>{items}</ul>"
    elif tag == "p" or r.random() < 0.4:
        body = _words(r, 2, 40)
    else:
        body = "".join(f"<p>{_words(r, 2, 60)}</p>" for _ in range(r.randint(1, 4)))
    return f"<{tag}{name}>{body}</{tag}>"


def example_pages(n: int = 500, seed: int = 3) -> Iterator[tuple[str, str]]:
    """Pages and their main texts, one line for each block."""
    r = random.Random(seed)
    for _ in range(n):
        opening = r.choice(MAIN)
        lines, body = [], []
        for i in range(r.randint(1, 14)):
            tag = "h1" if i == 0 and r.random() < 0.8 else r.choice(["p"] * 9 + ["h2", "h3", "li", "blockquote", "pre", "td"])
            lines.append(_words(r, 1, 12) if tag[0] == "h" else _words(r, 1, 120))
            around = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</table>")}.get(tag, ("", ""))
            body.append(f"{around[0]}<{tag}>{lines[-1]}</{tag}>{around[1]}")
            if r.random() < 0.15:
                body.append(_side(r))
        closing = "".join(f"</{t.split()[0].strip('<>')}>" for t in reversed(opening.replace("><", "> <").split(" <")))
        before, after = ("".join(_side(r) for _ in range(r.randint(0, 4))) for _ in range(2))
        yield f"<html><body>{before}{opening}{''.join(body)}{closing}{after}</body></html>", "\n".join(lines)
