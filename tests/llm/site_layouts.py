"""Synthetic layouts for common site types. The training layouts were extended until these were extracted correctly.

{M} and {T} are placeholders for an article paragraph and heading; {x} and {t} are their boilerplate equivalents.
"""

SITE_LAYOUTS = {
    "magazine": """<a class=skip-link href=#c>{t}</a><div class=masthead><a href=/>{t}</a><ul><li><a href=/a>{t}</a>
        <li><a href=/b>{t}</a></ul></div><main id=c><article class=story><h1>{T}</h1><div class=story-body><p>{M}</p>
        <p>{M}</p><div class=advert-slot><p>{x}</p></div><p>{M}</p></div></article><section class=related-stories>
        <h2>{t}</h2><a href=/c>{t}</a><a href=/d>{t}</a></section></main><footer><small>{x}</small></footer>""",
    "manual": """<nav class=toc><ol><li><a href=#a>{t}</a><li><a href=#b>{t}</a></ol></nav><div class=document>
        <section id=install><h1>{T}</h1><p>{M}</p><pre><code>{M}</code></pre><section id=usage><h2>{T}</h2><p>{M}</p>
        <ol><li>{M}<li>{M}</ol></section></section></div><div class=footer>{x}</div>""",
    "weblog": """<div id=wrapper><header class=site-header><p class=site-title><a href=/>{t}</a></p></header>
        <div id=primary><article class="post hentry"><h1 class=entry-title>{T}</h1><div class=entry-content><p>{M}</p>
        <p>{M}</p><h3>{T}</h3><p>{M}</p></div></article><div class=comments-area><ol class=comment-list><li><cite>{t}
        </cite><p>{x}</p><li><cite>{t}</cite><p>{x}</p></ol><form><label>{t}</label><textarea></textarea></form></div>
        </div><aside id=secondary><h2>{t}</h2><p>{x}</p></aside></div>""",
    "encyclopedia": """<div id=content><h1>{T}</h1><div id=bodyContent><p>{M}</p><h2><span>{T}</span></h2><p>{M}</p>
        <dl><dt>{T}<dd>{M}</dl><p>{M}</p></div></div><div id=navigation><h2>{t}</h2><ul><li><a href=/a>{t}</a>
        <li><a href=/b>{t}</a></ul></div><div id=footer><ul><li>{x}</ul></div>""",
    "utility classes": """<nav class="flex gap-4"><a href=/>{t}</a><a href=/a>{t}</a></nav><main class="mx-auto px-4">
        <div class="grid gap-8"><div class="col-span-2"><h1 class=text-xl>{T}</h1><p class=mt-4>{M}</p><p class=mt-4>{M}
        </p><p class=mt-4>{M}</p></div><aside class="p-2"><p>{x}</p></aside></div></main>
        <footer class=py-8>{x}</footer>""",
    "report with a table": """<header><a href=/>{t}</a></header><article><h1>{T}</h1><p>{M}</p><table><thead><tr><th>{T}
        <th>{T}<tbody><tr><td>{T}<td>{T}<tr><td>{T}<td>{T}</table><p>{M}</p></article><footer>{x}</footer>""",
    "dialog first": """<div role=dialog class=consent><h2>{t}</h2><p>{x}</p><p>{x}</p><button>{t}</button></div>
        <ol class=breadcrumb><li><a href=/>{t}</a><li>{t}</ol><div itemprop=articleBody><h1>{T}</h1><p>{M}</p><p>{M}</p>
        </div><div class=subscribe-box><h3>{t}</h3><p>{x}</p></div>""",
    "recipe": """<nav><a href=/>{t}</a></nav><main><h1>{T}</h1><p>{M}</p><h2>{T}</h2><ul class=ingredients><li>{T}
        <li>{T}<li>{T}</ul><h2>{T}</h2><ol class=steps><li><p>{M}</p><li><p>{M}</p></ol></main><div id=comments><h2>{t}
        </h2><p>{x}</p><p>{x}</p></div>""",
    "sidebar first": """<div class=row><div class="col-3 sidebar"><h4>{t}</h4><p>{x}</p><p>{x}</p></div>
        <div class=col-9><h2>{T}</h2><p>{M}</p><blockquote><p>{M}</p></blockquote><p>{M}</p></div></div>
        <div class=site-footer>{t}</div>""",
    "one wrapper per paragraph": """<div id=app><header><nav><a href=/>{t}</a></nav></header><article><div class=c1>
        <h1>{T}</h1></div><div class=c2><p>{M}</p></div><div class=c2><p>{M}</p></div><aside><p>{x}</p></aside>
        <div class=c2><p>{M}</p></div></article><footer><p>{x}</p></footer></div>""",
}
