"""Pages whose markup misleads: the article stays, what surrounds it goes. All pages are made up."""

import pytest

from logflow.llm.html_text import extract_main_text, main_text

TEXT = "The council said on Monday that the bridge will be closed for the rest of the year, and that it is not clear " \
       "who will pay for the work that has to be done on it."
REMARK = "I think that this is the best thing for all of us, and I was there on the day that it was built."


@pytest.mark.parametrize("page, expected", [
    (f'<div class="content no-sidebar"><h1>Bridge</h1><p>{TEXT}</p></div>', f"Bridge\n{TEXT}"),
    (f'<div class="research-notice"><h1>Bridge</h1><p>{TEXT}</p></div><div class="ads"><p>Buy it</p></div>',
     f"Bridge\n{TEXT}"),
    (f'<div class="notice"><article><p>{TEXT}</p><div class="share">Share it</div></article></div>', TEXT),
    (f'<a name="top"><p>{TEXT}</p><p>{TEXT}</p>', f"{TEXT}\n{TEXT}"),
    (f'<article><header class="entry-header"><h1>Bridge</h1></header><p>{TEXT}</p></article>', f"Bridge\n{TEXT}"),
    (f'<article><p>{TEXT}</p><p><a href="x">{TEXT}</a> More.</p></article>', f"{TEXT}\n{TEXT} More."),
    (f'<article><p class="lead>{TEXT}</p><p>More.</p></article>', f"{TEXT}\nMore."),
    (f'<main><p>{TEXT}</p></main><div id="comments"><article><p>{REMARK}</p></article></div>', TEXT),
    (f'<header class="masthead"><h1>News</h1></header><nav>Home</nav><p>{TEXT}</p><footer>{REMARK}</footer>', TEXT),
])
def test_names_hint_but_do_not_decide(page, expected):
    assert main_text(page) == expected


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
