"""Labelled training pages: known texts set in common page layouts, so each block's label is known."""

from __future__ import annotations

import html
from random import Random

#: Elements that wrap the main text of a page.
MAIN = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<article class="post">{}</article>',
    '<div id="content">{}</div>', '<div class="article-body">{}</div>', '<div class="entry-content">{}</div>',
    '<section class="story main-text">{}</section>', '<div role="main">{}</div>',
    "{}",
)

#: How blocks of main text are set: what opens them, each block, what closes them, and how many blocks at most.
COMMON_BLOCK = "", "<p>{}</p>", "", 1
RARE_BLOCKS = (
    *(("", f"<h{level}>{{}}</h{level}>", "", 1) for level in (2, 2, 3, 3, 4, 5, 6)),
    ("<ul>", "<li>{}</li>", "</ul>", 5), ("<ol>", "<li>{}</li>", "</ol>", 5), *4 * (("<ul>", '<li><a href="/x">{}</a></li>', "</ul>", 8),),
    ("<ul>", "<li><p>{}</p></li>", "</ul>", 3), ("", '<p><a href="/x">{}</a></p>', "", 2), ("", '<h3><a href="/x">{}</a></h3>', "", 1),
    ("<blockquote>", "<p>{}</p>", "</blockquote>", 2), ("", "<blockquote>{}</blockquote>", "", 1), ("", "<pre>{}</pre>", "", 1),
    ("<figure><img src=x>", "<figcaption>{}</figcaption>", "</figure>", 1), ("<dl>", "<dt>{}</dt>", "</dl>", 3), ("<div>", "<p>{}</p>", "</div>", 4),
    ("", "<div>{}</div>", "", 1), ("<table><tr>", "<td>{}</td>", "</tr></table>", 4), ("<section>", "<p>{}</p>", "</section>", 4),
)

#: Elements around the main text; ``{}`` is a sentence or two of other text.
AROUND = (
    "<header><p>{}</p></header>", "<header><h1>{}</h1><p>{}</p></header>", '<header class="site-header"><h2>{}</h2></header>', '<div class="header top">{}</div>',
    "<aside><p>{}</p></aside>", '<aside class="sidebar"><h3>Related</h3><p>{}</p></aside>', '<div class="sidebar">{}</div>',
    '<div class="ad">{}</div>', '<div class="advert">{}</div>', '<div class="ads banner">{}</div>',
    '<div class="sponsored promo"><p>{}</p></div>', '<div class="cookie-notice"><p>{}</p></div>',
    '<div class="cookie consent banner">{}</div>', '<div id="notice" role="alert">{}</div>', '<div class="notice">{}</div>',
    '<form action="/s"><p>{}</p><input name="q"><button>Search</button></form>', '<div class="newsletter signup">{}</div>',
    '<div class="breadcrumbs">{}</div>', '<div class="share social">{}</div>', '<div class="related"><p>{}</p></div>',
    '<div class="popup modal"><p>{}</p></div>',
)

#: Elements that follow the main text, inside its wrapper or after it.
AFTER = (
    '<section class="comments"><h3>Comments</h3><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>',
    '<section id="comments"><p>{}</p></section>', '<div class="comments"><p>{}</p><p>{}</p></div>',
    '<div id="comments"><ul><li class="comment">{}</li></ul></div>', '<div class="user-comment reply"><p>{}</p></div>',
)
FOOTERS = ("<footer>&copy; {}</footer>", "<footer><p>{}</p></footer>", '<div class="footer">{}</div>', '<div id="footer">{}</div>')


def _menu(words: list[str], draw: Random) -> str:
    links = "".join(f'<li><a href="/{k}">{html.escape(w)}</a></li>' for k, w in enumerate(words))
    return draw.choice(("<nav><ul>{}</ul></nav>", '<ul class="menu">{}</ul>', '<div class="nav"><ul>{}</ul></div>')).format(links)


def labelled_pages(texts: list[str], seed: int = 1) -> list[tuple[str, set[str]]]:
    """One page for each text with a word, and the page's blocks of main text; the other blocks use other texts."""
    draw = Random(seed)
    lines = [" ".join(line.split()) for text in texts for line in text.split("\n") if line.strip()]
    pages = []
    for text in texts:
        blocks = [" ".join(line.split()) for line in text.split("\n") if line.strip()]
        if not blocks:
            continue

        title = blocks[0][:60].strip()

        def other() -> str:
            text = draw.choice(lines)[:draw.choice((20, 60, 200))].strip()
            return html.escape(text if text not in blocks and text != title else f"{text} ...")

        def fill(layout: str) -> str:
            return layout.format(*(other() for _ in range(layout.count("{}"))))

        body, k = f"<h1>{html.escape(title)}</h1>", 0
        while k < len(blocks):
            opening, layout, closing, most = draw.choice(RARE_BLOCKS) if draw.random() < 0.35 else COMMON_BLOCK
            taken = blocks[k:k + draw.randint(1, most)]
            body += opening + "".join(layout.format(html.escape(block)) for block in taken) + closing
            k += len(taken)
        inside = "".join(fill(draw.choice(AROUND[4:] + AFTER)) for _ in range(draw.random() < 0.4))
        before = "".join(fill(draw.choice(AROUND)) for _ in range(draw.randint(0, 3)))
        after = "".join(fill(draw.choice(AROUND + AFTER)) for _ in range(draw.randint(0, 2)))
        main = draw.choice(MAIN).format(body + inside)
        if draw.random() < 0.1:  # a fragment, without a frame around the main text
            pages.append((main, {*blocks, title}))
            continue
        page = (
            f"<html><head><title>{html.escape(title)}</title></head><body>{_menu(other().split()[:6], draw)}{before}"
            f"{main}{after}{fill(draw.choice(FOOTERS))}</body></html>"
        )
        pages.append((page, {*blocks, title}))
    return pages
