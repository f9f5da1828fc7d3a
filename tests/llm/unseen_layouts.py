"""Synthetic held-out page layouts, written after the training layouts were frozen and never used to tune them.

{M} and {T} are placeholders for an article paragraph and heading; {x} and {t} are their boilerplate equivalents.
"""

UNSEEN_LAYOUTS = {
    "public office": """<div class=gov-cookie-banner><h2>{t}</h2><p>{x}</p></div><header role=banner><a href=/>{t}</a>
        </header><div class=width-container><main role=main><h1>{T}</h1><p class=lead>{M}</p><h2>{T}</h2><p>{M}</p><ul>
        <li>{M}<li>{M}</ul><p>{M}</p></main></div><footer><h2>{t}</h2><a href=/a>{t}</a><p>{x}</p></footer>""",
    "press release": """<div id=top><a href=/>{t}</a> <a href=/a>{t}</a></div><div class=release><h1>{T}</h1><h2>{T}
        </h2><p><b>{T}</b> {M}</p><p>{M}</p><p>{M}</p><h3>{T}</h3><p>{M}</p></div><div class=social-share>
        <a href=/s>{t}</a><a href=/t>{t}</a></div><div id=bottom>{x}</div>""",
    "journal paper": """<nav><a href=/>{t}</a></nav><article><header><h1>{T}</h1></header><section class=abstract>
        <h2>{T}</h2><p>{M}</p></section><section class=methods><h2>{T}</h2><p>{M}</p><figure><img><figcaption>{M}
        </figcaption></figure><p>{M}</p></section></article><aside><h2>{t}</h2><a href=/a>{t}</a></aside>""",
    "questions and answers": """<header><nav><a href=/>{t}</a><a href=/a>{t}</a></nav></header><main><h1>{T}</h1>
        <p>{M}</p><details><summary>{T}</summary><p>{M}</p></details><details><summary>{T}</summary><p>{M}</p></details>
        </main><footer><p>{x}</p></footer>""",
    "newsletter archive": """<table width=600><tr><td class=header><a href=/>{t}</a><tr><td class=body><h1>{T}</h1>
        <p>{M}</p><p>{M}</p><h2>{T}</h2><p>{M}</p><tr><td class=footer><p>{x}</p><a href=/u>{t}</a></table>""",
    "local paper": """<div class=ad-leaderboard>{t}</div><nav><ul><li><a href=/>{t}</a></ul></nav><div class=container>
        <article><h1>{T}</h1><p class=standfirst>{M}</p><div class=article__body><p>{M}</p><aside class=read-more>
        <a href=/r>{t}</a></aside><p>{M}</p><p>{M}</p></div></article><div class=most-popular><h3>{t}</h3><ol><li>
        <a href=/1>{t}</a><li><a href=/2>{t}</a></ol></div></div><section class=reader-comments><p>{x}</p></section>""",
    "home page of old": """<center><a href=/>{t}</a> - <a href=/a>{t}</a></center><hr><h1>{T}</h1><p>{M}<p>{M}
        <h2>{T}</h2><p>{M}<hr><address><a href=/m>{t}</a></address>""",
    "tutorial": """<aside class=left-nav><a href=/1>{t}</a><a href=/2>{t}</a></aside><main><div class=markdown><h1>{T}
        </h1><p>{M}</p><div class=highlight><pre>{M}</pre></div><p>{M}</p><div class=admonition><p>{M}</p></div></div>
        <div class=pagination><a href=/p>{t}</a><a href=/n>{t}</a></div></main>""",
    "interview": """<header><h2><a href=/>{t}</a></h2></header><article><h1>{T}</h1><p><em>{M}</em></p><p><strong>{T}
        </strong></p><p>{M}</p><p><strong>{T}</strong></p><p>{M}</p><footer><a href=/t>{t}</a></footer></article>
        <div id=discussion><div class=reply><a href=/u>{t}</a><p>{x}</p></div></div>""",
    "book chapter": """<div class=navheader><a href=/p>{t}</a><a href=/n>{t}</a></div><div class=chapter>
        <div class=titlepage><h1>{T}</h1></div><p>{M}</p><div class=sect1><h2>{T}</h2><p>{M}</p><p>{M}</p></div>
        <div class=sect1><h2>{T}</h2><p>{M}</p></div></div><div class=navfooter><a href=/u>{t}</a></div>""",
}
