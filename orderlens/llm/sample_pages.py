"""Generated web pages with known main text, to train and test extraction on.

The words of articles are made up or common anywhere. Menus, notices, adverts, forms and comments use
words that are common there, in four languages. Layouts, element names and class
names are drawn at random from what is common on the web; some wrappers have names
that say nothing, around articles and everything else alike.
"""

from __future__ import annotations

import functools

import numpy as np

SYLLABLES = "an be ca do el fi ga ho in jo ka lu mo ne or pa qui re sa ti un ve wo xa yo ze th st er on".split()
#: Words that are common in any text.
COMMON = ("the of and to in a is that for it as was with on by at from we our your you this all be are has have will not more about new after "
          "before they said can one der die das und in zu den mit von für auf ist nicht ein eine sich dem auch es an werden aus er wir sie bei nur "
          "le la les de des du et à un une en est que pour dans qui sur par plus pas au nous vous il elle avec se sont ce cette "
          "el los las y del al una con por para su como más pero sus le ya o este sí porque esta entre cuando muy sin sobre también").split()
MAIN = ("article", "main", "article", 'div class="content"', 'div class="post"', 'div id="main-content"', 'div class="entry-content"',
        'div class="article-body"', 'div class="story"', 'section class="post-content"', 'div role="main"', 'div class="text"')
MENUS = ("nav", "nav", 'ul class="menu"', 'div class="navbar"', 'div id="navigation"', 'div class="breadcrumbs"', 'div class="tags"',
         'div class="social share"', 'div class="pagination"')
ASIDES = ("aside", 'div class="sidebar"', 'div class="related"', 'div class="widget"', 'section class="recommended"', 'div id="sidebar"')
ADVERTS = ('div class="ad"', 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div id="banner"',
           'div class="promo"', 'div class="sponsored"', 'aside class="ad"')
NOTICES = ('div class="cookie"', 'div class="cookie-consent"', 'div class="notice"', 'div role="alert"', 'div class="newsletter"',
           'div class="popup"', 'div id="consent"', 'div class="subscribe"', 'div class="disclaimer"')
COMMENTS = ('section class="comments"', 'div class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="comment"',
            'div class="discussion"', 'div class="replies"')
FOOTERS = ("footer", "footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"')
HEADERS = ("header", "header", 'div class="header"', 'div id="masthead"', 'div class="site-header"')
#: Names of wrappers that say nothing about what is inside.
NEUTRAL = "container grid row col page wrapper inner outer box block section layout panel desktop mobile md lg body site app root".split()

#: What menus, adverts, notices, comment headings, forms and footers say.
MENU_WORDS = ("Home", "News", "About us", "Contact", "Login", "Search", "Sport", "Politics", "Share", "Next page", "Startseite", "Über uns",
              "Kontakt", "Anmelden", "Teilen", "Accueil", "À propos", "Connexion", "Partager", "Inicio", "Quiénes somos", "Contacto", "Compartir")
ADVERT_WORDS = ("Advertisement", "Sponsored", "Buy now and save 20%", "Free shipping on all orders", "Limited offer, order today",
                "Anzeige", "Jetzt kaufen und sparen", "Nur heute im Angebot", "Publicité", "Achetez maintenant", "Offre limitée, livraison gratuite",
                "Publicidad", "Compra ahora", "Oferta limitada, envío gratis")
NOTICE_WORDS = ("We use cookies to improve your experience", "Accept all cookies", "By using this site you agree to our privacy policy",
                "Subscribe to our newsletter", "Sign up for free updates by email", "Please enable JavaScript", "Wir verwenden Cookies",
                "Alle Cookies akzeptieren", "Newsletter abonnieren", "Datenschutzerklärung", "Nous utilisons des cookies", "Tout accepter",
                "Abonnez-vous à notre newsletter", "Utilizamos cookies", "Aceptar todas las cookies", "Suscríbete a nuestro boletín")
COMMENT_HEADINGS = ("{} comments", "Comments ({})", "{} replies", "Leave a comment", "Join the discussion", "{} Kommentare", "Kommentar schreiben",
                    "{} commentaires", "Laisser un commentaire", "{} comentarios", "Deja un comentario")
RELATED_HEADINGS = ("Related articles", "Read more", "Most read", "You may also like", "Mehr zum Thema", "Meistgelesen", "À lire aussi",
                    "Les plus lus", "Te puede interesar", "Lo más leído")
FORM_WORDS = ("Your name", "Your email address", "Send", "Search", "Password", "Ihre E-Mail-Adresse", "Senden", "Votre adresse e-mail", "Envoyer",
              "Tu correo electrónico", "Enviar")
FOOTER_WORDS = ("All rights reserved", "Terms of use", "Privacy policy", "Imprint", "Alle Rechte vorbehalten", "Impressum", "Tous droits réservés",
                "Mentions légales", "Todos los derechos reservados", "Aviso legal")


#: Telling words, which articles have now and then as well.
TELLING = " ".join((*MENU_WORDS, *ADVERT_WORDS, *NOTICE_WORDS, *RELATED_HEADINGS, *FORM_WORDS, *FOOTER_WORDS)).split()


@functools.lru_cache(maxsize=1)
def word_pool() -> list[str]:
    """Words to draw from: over half made up and hardly ever repeated, most others
    common, a few telling."""
    rng = np.random.default_rng(9)
    parts = rng.choice(SYLLABLES, (60_000, 5))
    made_up = ["".join(row[:size]) for row, size in zip(parts.tolist(), rng.integers(3, 6, len(parts)))]
    return made_up + COMMON * (48_000 // len(COMMON)) + TELLING * (2_000 // len(TELLING))


def sample_page(rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    main: set[str] = set()
    pool = word_pool()

    def chance(share: float) -> bool:
        return rng.random() < share

    def one(choices) -> str:
        return choices[rng.integers(len(choices))]

    def words(low: int, high: int) -> str:
        text = " ".join(map(pool.__getitem__, rng.integers(0, len(pool), rng.integers(low, high)).tolist()))
        return text.capitalize() + ("." if high > 8 else "")

    def within(kind: str, inner: str) -> str:
        if chance(0.25):
            name = one(NEUTRAL) if chance(0.7) else "".join(rng.choice([*"abcdefghijklmnopqrstuvwxyz"], 6))
            inner = f'<div class="{name}">{inner}</div>'
        return f"<{kind}>{inner}" + ("" if chance(0.02) else f"</{kind.split()[0]}>")

    def nameless(kinds) -> str:
        """One of the kinds, or a wrapper that only its words give away."""
        return one(("div", f'div class="{one(NEUTRAL)}"')) if chance(0.2) else one(kinds)

    def sentences() -> str:
        return " ".join(words(3, 25) for _ in range(rng.integers(1, 6)))

    def kept(text: str) -> str:
        main.add(text)
        return text

    def links() -> str:
        return "".join(within("li", f'<a href="/{k}">{one(MENU_WORDS) if chance(0.5) else words(1, 4)}</a>') for k in range(rng.integers(2, 8)))

    def told(phrases) -> str:
        """One or two typical phrases, some with other words after them."""
        text = ". ".join(rng.choice(phrases, rng.integers(1, 3), replace=False))
        return text + (". " + words(2, 12) if chance(0.2) else one(["", "."]))

    def prose(note, phrases=()) -> str:
        kinds = rng.choice(["p", "p", "p", "p", "div", "h2", "blockquote", "li", "td", "pre"], rng.integers(1, 9))
        parts = []
        for kind in kinds:
            text = note(told(phrases) if phrases and chance(0.05) else words(1, 8) if kind == "h2" or chance(0.15) else sentences())
            shown = f"<b>{text}</b>" if chance(0.1) else text
            parts.append(f"<{kind}>{shown}" + ("<br>" if chance(0.1) else "" if chance(0.1) else f"</{kind}>"))
        return "".join(parts)

    def extra(after: bool = True) -> str:
        kind = rng.integers(6 if after else 5)
        if kind == 0:
            named = one(ADVERTS)
            return within(named, sentences()) if chance(0.5) else within("p" if chance(0.2) else nameless([named]), told(ADVERT_WORDS))
        if kind == 1:
            named = one(NOTICES)
            return within(named, prose(str) if chance(0.3) else sentences()) if chance(0.4) else within("p" if chance(0.2) else nameless([named]), told(NOTICE_WORDS))
        if kind == 2:
            heading = within(one(["h2", "h3", "h4"]), one(RELATED_HEADINGS)) if chance(0.5) else ""
            return within(one(ASIDES), heading + (prose(str) if chance(0.5) else within("ul", links())))
        if kind == 3:
            inner = f"<label>{one(FORM_WORDS) if chance(0.6) else words(1, 4)}</label><input><button>{one(FORM_WORDS)}</button>"
            return within("form", inner + (sentences() if chance(0.3) else ""))
        if kind == 4:
            return within(nameless(MENUS), within("ul", links()))
        heading = f"<{(level := one(['h2', 'h3', 'h4', 'p']))}>{one(COMMENT_HEADINGS).format(rng.integers(1, 300))}</{level}>" if chance(0.6) else ""
        said = "".join(within(one(["div", "li", "p", "article"]), sentences()) for _ in range(rng.integers(0 if heading else 1, 5)))
        return within(one(COMMENTS), heading + said) if chance(0.6) or not heading else heading + (within(one(COMMENTS), said) if said else "")

    body = []
    if chance(0.4):
        inner = (within("h1", words(1, 4)) if chance(0.5) else words(1, 5)) + (extra(False) if chance(0.3) else "")
        body.append(within(one(HEADERS), inner))
    if chance(0.8):
        body.append(within(nameless(MENUS), within("ul", links())))
    body += [extra(False) for _ in range(rng.integers(0, 3))]
    article, shell = [], nameless(MAIN) if chance(0.8) else "div"
    named = shell in MAIN
    if chance(0.85):
        article.append(within("header", within("h1", kept(words(2, 12)))) if chance(0.1) else within("h1", kept(words(2, 14))))
    quoted = FOOTER_WORDS + NOTICE_WORDS + ADVERT_WORDS if named else ()  # a named article may say anything
    article.append(prose(kept, quoted))
    for _ in range(rng.integers(0, 3)):
        article += [extra(False), prose(kept, quoted)] if chance(0.5) else [extra()]
    if not chance(0.03):
        whole = within(shell, "".join(article))
        body.append(within(f'div class="{one(NEUTRAL)}"', whole) if chance(0.3) else whole)
    else:
        main.clear()
    body += [extra() for _ in range(rng.integers(0, 3))]
    if chance(0.85):
        closing = told(FOOTER_WORDS) if chance(0.5) else sentences()
        body.append(within(one(FOOTERS), ("&copy; " if chance(0.6) else "") + closing))
    if chance(0.2):
        body = [f'<div class="{one(NEUTRAL)}">', *body, "</div>"]
    head = f"<head><title>{words(2, 12)}</title><style>p{{margin:0}}</style><script>var t='</p>';</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{''.join(body)}</body></html>", main
