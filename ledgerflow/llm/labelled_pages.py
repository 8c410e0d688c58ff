"""Labelled web pages that the main-text model learns from.

The pages are made up for training: usual page parts are put together in many combinations. The element that opens a part
carries ``data-main``, which says whether its text belongs to the article; the model never sees that attribute.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Parts around an article; {link} is a link with a short text, {text} a sentence.
BOILERPLATE = (
    "<nav data-main=0><ul><li>{link}</li><li>{link}</li><li>{link}</li></ul></nav>",
    "<div data-main=0 class='menu' role='navigation'><ul><li>{link}</li><li>{link}</li></ul></div>",
    "<header data-main=0><div class='site-header'><p>{text}</p>{link}</div></header>",
    "<div data-main=0 id='header'><p>{text}</p></div>",
    "<footer data-main=0><p>{text}</p><p>{text}</p></footer>",
    "<div data-main=0 id='footer' class='copyright'>{text}</div>",
    "<aside data-main=0><h3>{text}</h3><p>{text}</p></aside>",
    "<div data-main=0 class='sidebar widget'><p>{text}</p><ul><li>{link}</li></ul></div>",
    "<div data-main=0 class='ad'>{text}</div>",
    "<div data-main=0 class='ads banner advert'><p>{text}</p></div>",
    "<div data-main=0 class='sponsored promo'>{text}</div>",
    "<div data-main=0 class='cookie-notice' role='alert'><p>{text}</p></div>",
    "<div data-main=0 id='notice' class='consent popup'>{text}</div>",
    "<form data-main=0><p>{text}</p><label>{text}</label></form>",
    "<div data-main=0 class='newsletter subscribe'><form><p>{text}</p></form></div>",
    "<section data-main=0 id='comments'><h3>{text}</h3><div class='comment'><p>{text} {text}</p></div><div class='comment'><p>{text}</p></div></section>",
    "<div data-main=0 class='comments'><ul class='comment-list'><li class='comment'><p>{text} {text}</p></li></ul></div>",
    "<div data-main=0 class='related share social'><ul><li>{link}</li><li>{link}</li></ul></div>",
    "<div data-main=0 class='breadcrumb pagination'>{link} {link}</div>",
)
#: Elements that hold an article, and its blocks.
ARTICLES = ("article", "main", "div class='content'", "div id='main' class='post'", "div class='article-body'", "div class='entry text story'", "section")
BLOCKS = (
    "<p>{text} {text} {text}</p>", "<p>{text}</p>", "<p>{text} {link} {text}</p>", "<h1>{text}</h1>", "<h2>{text}</h2>", "<ul><li>{text}</li><li>{text}</li></ul>",
    "<blockquote><p>{text}</p></blockquote>", "<div><p>{text} {text}</p></div>", "<table><tr><td>{text}</td><td>{text}</td></tr></table>", "<pre>{text}</pre>", "<figure><figcaption>{text}</figcaption></figure>", "{text} {text}",
    "<p>{text} <em class='term'>{text}</em> {text}</p>", "<p>{text} <span data-main=0 class='ad'>{text}</span> {text}</p>", "<p>{text} <a data-main=0 class='sponsored promo'>{text}</a></p>",
)


def labelled_pages(n: int = 600, seed: int = 11) -> Iterator[str]:
    """``n`` pages, the same for the same seed."""
    rng = random.Random(seed)

    def fill(part: str) -> str:
        while "{text}" in part:
            part = part.replace("{text}", " ".join(["word"] * rng.randint(3, 25)), 1)
        return part.replace("{link}", f"<a href='/x'>{' '.join(['word'] * rng.randint(1, 4))}</a>")

    for _ in range(n):
        around = [fill(rng.choice(BOILERPLATE)) for _ in range(rng.randint(2, 7))]
        cut, opening = rng.randint(1, len(around)), rng.choice(ARTICLES)
        blocks = [fill(rng.choice(BLOCKS)) for _ in range(rng.randint(2, 9))]
        if rng.random() < 0.3:
            blocks.insert(rng.randint(1, len(blocks)), fill(rng.choice(BOILERPLATE)))
        article = f"<{opening} data-main=1>{''.join(blocks)}</{opening.split()[0]}>"
        body = "".join([*around[:cut], article, *around[cut:]])
        yield f"<html><body>{f'<div class=wrapper>{body}</div>' if rng.random() < 0.4 else body}</body></html>"
