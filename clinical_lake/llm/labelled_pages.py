"""Labelled pages to train the main-text model on.

Layouts are written by hand. `data-main` marks the elements that hold main text; {w}, {s}
and {p} stand for a word, a sentence and a paragraph of made-up text.
"""

from __future__ import annotations

import random

LAYOUTS = (
    """<head><title>{s}</title><script>x("</p>")</script></head><body><nav><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li>
    <li><a href="/c">{w}</a></li></ul></nav><div class="ad">{s}</div><article data-main><h1>{s}</h1><p>{p}</p><p>{w}</p><p><b>{p}<br><p>{s}</p></article>
    <footer>&copy; site.example {s}</footer></body>""",
    """<body><header class="site-header"><a href="/">{w}</a><p>{s}</p></header><div class="cookie-notice"><p>{p}</p><button>{w}</button></div>
    <main><article data-main><h1>{s}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul><blockquote>{p}</blockquote></article></main>
    <aside class="sidebar"><h3>{s}</h3><ul><li><a href="/x">{s}</a></li><li><a href="/y">{s}</a></li></ul><p>{p}</p></aside>
    <section class="comments" id="comments"><h3>{w}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>
    <footer><p>{p}</p></footer></body>""",
    """<body><div id="header"><h2>{w}</h2></div><div id="menu"><a href="/a">{w}</a> | <a href="/b">{w}</a></div><div id="content" data-main><h1>{s}</h1>
    <p>{p}</p><p>{p}</p><table><tr><td>{w}</td><td>{s}</td></tr></table><p>{w}</p></div><div id="sidebar"><p>{p}</p></div>
    <form action="/subscribe"><label>{s}</label><input name="mail"><p>{p}</p></form><div id="footer">{s}</div></body>""",
    """<body><nav class="breadcrumbs"><a href="/">{w}</a> <a href="/t">{w}</a></nav><div class="post"><div class="entry-content"><h1 data-main>{s}</h1>
    <p data-main>{p}</p><div class="advert"><p>{p}</p></div><p data-main>{p}</p><aside><p>{p}</p></aside><p data-main>{s}</p><div class="share"><a href="/s">{w}</a></div></div></div>
    <div class="related"><h4>{s}</h4><a href="/r">{s}</a><p>{p}</p></div><ol class="replies"><li>{p}</li><li>{s}</li></ol></body>""",
    """<body><div role="banner" class="banner">{p}</div><section class="article-body" data-main><h1>{s}</h1><div>{p}</div><div>{s}</div><div>{p}</div></section>
    <div class="newsletter"><p>{s}</p><form><p>{s}</p></form></div><div class="promo">{p}</div><footer class="legal"><p>&copy; {s}</p><p>{p}</p></footer></body>""",
    """<body><article><div class="notice">{p}</div><h1 data-main>{s}</h1><p data-main>{w}</p><p data-main>{p}</p><div class="ads sponsored">{p}</div>
    <pre data-main>{s}</pre><p data-main>{p}</p><section id="comments"><p>{p}</p><p>{s}</p></section><form><p>{p}</p></form></article><footer>{s}</footer></body>""",
    """<body><header><h1>{w}</h1><nav><a href="/a">{w}</a></nav></header><main data-main><h2>{s}</h2><p>{p}</p><p>{s}</p></main>
    <div class="comment-list"><article class="comment"><p>{p}</p></article><article class="comment"><p>{s}</p></article></div>
    <aside><p>{s}</p></aside><div class="disclaimer"><p>{p}</p></div></body>""",
    """<body><p data-main>{p}</p><p data-main>{p}</p><p data-main>{s}</p></body>""",
    """<body><h1 data-main>{s}</h1><p data-main>{p}</p><p data-main>{s}</p><hr><p><a href="/1">{w}</a> <a href="/2">{w}</a></p></body>""",
    """<body><div class="topbar"><ul><li>{w}</li><li>{s}</li></ul></div><div class="alert warning">{s}</div><div class="story" data-main><h1>{s}</h1><p>{p}</p><p>{w}</p></div>
    <div class="widget"><p>{p}</p></div><div class="popup modal"><p>{p}</p></div><div class="discussion"><div class="user-comment">{p}</div></div><div class="copyright">{s}</div></body>""",
)
SYLLABLES = "an be co di en fo ge hi in ju ka lo me no or pa qui re sti tu un vo wa xy zé ö".split()


def _fill(layout: str, rng: random.Random) -> str:
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    style = rng.choice((str, str, str, str.upper, lambda s: s.replace(" ", "%%% ")))
    sentence = lambda: style(" ".join(word() for _ in range(rng.randint(3, 14)))).capitalize() + rng.choice((".", ".", "", "!"))
    texts = {"{w}": word, "{s}": sentence, "{p}": lambda: " ".join(sentence() for _ in range(rng.randint(1, 7)))}
    for mark, text in texts.items():
        parts = layout.split(mark)
        layout = parts[0] + "".join(text() + part for part in parts[1:])
    return layout


def labelled_pages(copies: int = 12, seed: int = 1) -> list[str]:
    """`copies` pages of each layout, each with other text."""
    rng = random.Random(seed)
    return [_fill(layout, rng) for layout in LAYOUTS for _ in range(copies)]
