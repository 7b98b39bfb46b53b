"""HTML layout templates in legacy and modern styles. All test pages are generated from sample documents."""

import random
from collections.abc import Sequence
from html import escape

# Each layout surrounds an article's title and paragraphs with boilerplate that also reads as prose.
LAYOUTS = {
    "semantic tags": (
        "<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>{paragraphs}"
        "</article><section><h2>Comments</h2>{comments}</section></main><aside><p>{aside}</p></aside>"
        "<footer>{notice}</footer>"
    ),
    "named divisions": (
        "<div id=top>{menu}</div><div class=cookie-bar>{notice}</div><div id=content><div class=post><h1>{title}</h1>"
        "{paragraphs}</div><div class=discussion>{comments}</div></div><div class=side><p>{aside}</p>{menu}</div>"
    ),
    "unnamed divisions": (
        "<div>{menu}</div><div><div><h1>{title}</h1>{paragraphs}</div><div>{comments}</div></div>"
        "<div><p>{aside}</p>{menu}</div><div>{notice}</div>"
    ),
    "unnamed comments in the main part": (
        "{menu}<main><div><h1>{title}</h1>{paragraphs}</div><div>{comments}</div></main><div>{notice}</div>"
    ),
    "table": (
        "<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td>{aside}"
        "<tr><td colspan=3>&copy; Site</table>"
    ),
    "line breaks": "<div>{menu}</div><div><h1>{title}</h1>{lines}</div><div>{menu}</div><div>{notice}</div>",
    "a division for each paragraph": (
        "<div>{menu}</div><div><h1>{title}</h1>{divisions}</div><div>{menu}</div><div>{notice}</div>"
    ),
    "a form around the page": (
        "<form action=/><nav>{menu}</nav><div><h1>{title}</h1>{paragraphs}</div><aside>{aside}</aside>"
        "<footer>{notice}</footer></form>"
    ),
    "a wrapper named after its sidebar": (
        "<div class='page sidebar-right'>{menu}<article><h1>{title}</h1>{paragraphs}</article>"
        "<div class=sidebar>{aside}</div></div>"
    ),
    "teasers as articles": (
        "{menu}<article><h1>{title}</h1>{paragraphs}</article>"
        "<div><article><h3><a href=/next>Next</a></h3><p>{aside}</p></article></div>"
    ),
    "inline adverts": (
        "<article><h1>{title}</h1><span class=ad>{notice}</span>{paragraphs}<ins class=adsbygoogle>{aside}</ins>"
        "</article><cookie-notice>{notice}</cookie-notice>"
    ),
}


def page(
    layout: str,
    title: str,
    paragraphs: Sequence[str],
    filler_texts: Sequence[str],
    rng: random.Random,
) -> str:
    def sample_filler(max_chars: int) -> str:
        return escape(rng.choice(filler_texts)[:max_chars])

    texts = list(map(escape, paragraphs))
    body = LAYOUTS[layout].format(
        title=escape(title),
        paragraphs="".join(f"<p>{text}</p>" for text in texts),
        divisions="".join(f"<div><p>{text}</p></div>" for text in texts),
        lines="<br><br>".join(texts),
        menu="<ul>"
        + "".join(f"<li><a href=/{i}>{sample_filler(9)}</a>" for i in range(5))
        + "</ul>",
        comments="".join(
            f"<div><a href=/reader>{sample_filler(8)}</a><p>{sample_filler(260)}</p></div>"
            for _ in range(3)
        ),
        aside=sample_filler(300),
        notice=sample_filler(120),
    )
    return f"<!DOCTYPE html><html><head><title>{escape(title)} | Site</title></head><body>{body}</body></html>"
