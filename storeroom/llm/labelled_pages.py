"""Made-up web pages with their main text marked, to learn page layouts from.

The attribute ``data-main`` says whether an element is main text (``1``) or not (``0``);
it holds for all inside until another element says otherwise. The pages are
composed at random from the parts below; words are random letters, so only
layout can be learned.
"""

from __future__ import annotations

from random import Random

# Where the main text stands. {} takes the article.
MAIN_PLACES = (
    "<article data-main=1>{}</article>",
    "<main><article data-main=1 class='post hentry'>{}</article></main>",
    "<main data-main=1>{}</main>",
    "<div id='main'><div class='article-body' data-main=1>{}</div></div>",
    "<div class='wrapper'><div class='post-content' data-main=1>{}</div></div>",
    "<div id='content' data-main=1>{}</div>",
    "<section class='story' data-main=1>{}</section>",
    "<div itemprop='articleBody' data-main=1>{}</div>",
    "<div><div data-main=1>{}</div></div>",
    "<table><tr><td data-main=1>{}</td></tr></table>",
    "<form id='aspnet' action='/'><div class='entry' data-main=1>{}</div></form>",
)
# What else stands on a page. {links} is a list of links, {line} a short text and {text} a long one.
FURNITURE = (
    "<nav><ul>{links}</ul></nav>", "<div class='menu'><ul>{links}</ul></div>", "<ul id='main-nav'>{links}</ul>", "<ul>{links}</ul>",
    "<div role='navigation'>{links}</div>", "<div class='breadcrumbs'>{links}</div>", "<div class='pagination'>{links}</div>",
    "<header><h1>{line}</h1><p>{line}</p></header>", "<div id='header'><h2>{line}</h2>{links}</div>", "<header>{text}</header>",
    "<footer>{line}</footer>", "<footer><p>{text}</p><ul>{links}</ul></footer>", "<div class='site-footer'><p>{line}</p></div>",
    "<div class='copyright'>{text}</div>",
    "<aside><h3>{line}</h3><p>{text}</p></aside>", "<div class='sidebar'><h3>{line}</h3><ul>{links}</ul><p>{text}</p></div>",
    "<div id='right-sidebar'><p>{text}</p></div>", "<div class='widget'><h4>{line}</h4><p>{line}</p></div>",
    "<div class='ad'>{line}</div>", "<div class='ad'>{text}</div>", "<div class='advertisement'><p>{text}</p></div>",
    "<div id='ads-top'>{line}</div>", "<section class='sponsored'><p>{text}</p></section>", "<div class='promo'><p>{line}</p></div>",
    "<div class='cookie-notice'><p>{text}</p><button>{line}</button></div>", "<div id='consent'>{text}</div>",
    "<div class='notice'>{text}</div>", "<div role='dialog'><p>{line}</p></div>", "<div class='alert banner'>{line}</div>",
    "<form><p>{line}</p><label>{line}</label><input name='q'><button>{line}</button></form>", "<form class='newsletter'>{text}</form>",
    "<div class='subscribe'><p>{text}</p></div>", "<div class='login-form'><label>{line}</label></div>",
    "<div class='comments'><h3>{line}</h3><p>{text}</p><p>{text}</p></div>", "<section id='comments'><div class='comment'><p>{text}</p></div></section>",
    "<ol class='comment-list'><li><p>{text}</p></li><li>{line}</li></ol>", "<div id='disqus_thread'><p>{text}</p></div>",
    "<div class='share'>{links}</div>", "<div class='social-links'>{line}</div>", "<div class='related-posts'><h3>{line}</h3><ul>{links}</ul></div>",
    "<section class='recommended'><p>{text}</p></section>",
)
# What an article is made of.
ARTICLE_PARTS = ("<p>{text}</p>",) * 8 + (
    "<p>{line}</p>", "<p>{line}<p>{line}", "<p><b>{text}<br>", "<h2>{line}</h2>", "<h3>{line}</h3><p>{text}</p>", "<blockquote><p>{text}</p></blockquote>",
    "<ul><li>{text}</li><li>{line}</li></ul>", "<ol><li>{line}<li>{line}</ol>", "<div>{text}</div>", "{text}<br>{text}", "<section><p>{text}</p><p>{line}</p></section>",
    "<p>{line} <a href='/'>{line}</a> {text}</p>", "<p><a href='/'>{line}</a></p>", "<table><tr><td>{line}</td><td>{line}</td></tr></table>",
    "<pre>{text}</pre>", "<figure><figcaption>{line}</figcaption></figure>", "<dl><dt>{line}</dt><dd>{text}</dd></dl>", "<div><p>{text}</p><p>{text}</p></div>",
)


def _text(draw: Random, least: int, most: int) -> str:
    words = ["".join(draw.choice("abcdeghilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize() + draw.choice((".", ".", ".", "", "?", ":"))


def _filled(draw: Random, part: str) -> str:
    links = "".join(f"<li><a href='/{i}'>{_text(draw, 1, 4)}</a></li>" for i in range(draw.randint(2, 8)))
    while "{line}" in part:
        part = part.replace("{line}", _text(draw, 1, 8), 1)
    while "{text}" in part:
        part = part.replace("{text}", _text(draw, 8, 120), 1)
    return part.replace("{links}", links)


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` pages as HTML; the same seed gives the same pages."""
    draw = Random(seed)
    pages = []
    for number in range(count):
        def furniture(most: int) -> list[str]:
            return [f"<div data-main=0>{_filled(draw, p)}</div>" if draw.random() < 0.2 else _filled(draw, p).replace(">", " data-main=0>", 1)
                    for p in draw.choices(FURNITURE, k=draw.randint(0, most))]

        article = ["<h1>{line}</h1>"] * (draw.random() < 0.7) + draw.choices(ARTICLE_PARTS, k=draw.randint(1, 14))
        parts = [_filled(draw, part) for part in article]
        for extra in furniture(3):
            parts.insert(draw.randint(len(parts) // 2, len(parts)), extra)
        main = MAIN_PLACES[number % len(MAIN_PLACES)].replace("{}", "".join(parts))
        pages.append(f"<html><body>{''.join(furniture(6))}{main if draw.random() < 0.97 else ''}{''.join(furniture(5))}</body></html>")
    return pages
