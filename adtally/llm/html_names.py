"""Keywords that identify boilerplate in HTML attributes and headings."""

import re
from functools import lru_cache
from itertools import takewhile

# Words in a class, id or role that indicate boilerplate: English first, then German, French and Spanish.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    anzeige kommentar kommentare werbung commentaire commentaires publicite comentario comentarios publicidad
    """.split())
# Generic layout words that indicate neither boilerplate nor content.
NEUTRAL_WORDS = frozenset(
    "area articles block box container list main page posts reader section site user".split()
)
# Words after a qualifier describe what an element has or is about, as in ``has-sidebar`` or ``tag-cookies``.
QUALIFIERS = frozenset("category has no tag topic with without".split())
# Headings of the sections that follow an article, with digits removed, in the same languages.
CLOSING_HEADINGS = frozenset(heading.strip() for heading in """
    comment, comments, reader comments, replies, responses, leave a comment, leave a reply, read more, read next,
    related, related articles, related posts, share this, you may also like, kommentare, leserkommentare,
    mehr zum thema, commentaires, à lire aussi, comentarios, artículos relacionados
    """.split(","))

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=4096)
def words_of_names(names: str) -> frozenset[str]:
    """Tokenize space-separated names such as ``cookieBanner ad-slot`` into lowercase words.

    Each name is truncated at its first qualifier.
    """
    tokenized = (
        map(str.lower, _NAME_WORD_PATTERN.findall(name)) for name in names.split()
    )
    return frozenset(
        word
        for words in tokenized
        for word in takewhile(lambda word: word not in QUALIFIERS, words)
    )


def is_boilerplate_label(label: str) -> bool:
    """Return whether free text, such as a label or heading anchor, has only boilerplate words besides neutral ones."""
    words = set(_LETTERS_PATTERN.findall(label.lower())) - NEUTRAL_WORDS
    return bool(words) and words <= BOILERPLATE_WORDS


def is_closing_heading(text: str) -> bool:
    return " ".join(_LETTERS_PATTERN.findall(text.lower())) in CLOSING_HEADINGS
