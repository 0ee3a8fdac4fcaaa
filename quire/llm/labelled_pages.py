"""Made-up labelled pages that the main-text model is trained on.

Pages are put together from the parts below: ``[name]`` stands for one of the variants of a part.
``data-main`` marks where the article begins and ``data-other`` where something else begins;
everything below inherits the mark. ``$p`` stands for a paragraph, ``$s`` for a sentence, ``$w`` for a
word or two. The parts follow the layouts and class names that blogs, news sites, encyclopedias,
manuals, shops and hand-written pages commonly use.
"""

import random
import re

PARTS = {
    "page": (
        "<html><head><title>$s</title></head><body>[notice][top][blog][foot]</body></html>",
        "<html><head><title>$s</title></head><body class='single post'>[top][ad][news][ad][foot][notice]</body></html>",
        "<html><body>[top][wiki][foot]</body></html>",
        "<html><body>[top][simple][foot]</body></html>",
        "<html><body>[notice][top][simple][side][foot]</body></html>",
        "<html><body>[notice][top][manual][foot]</body></html>",
        "<html><body>[top][plain][comments][foot]</body></html>",
        "<html><body>[menu][ad]<article data-main><h1>$s</h1>[body][body]</article>[comments][form][foot]</body></html>",
        "<html><body>[menu]<article data-main><h1>$w</h1><p>$w</p></article><footer data-other>$p</footer></body></html>",
        "<html><body>[ad]<article data-main><h1>$s</h1><p>$s</p></article>[ad][foot]</body></html>",
        "<html><body data-main><h1>$s</h1>[body][body]</body></html>",
        "<html><body>[menu]<h1 data-main>$s</h1><p data-main>$p</p><p data-main>$p</p><ul data-main><li>$s</li></ul>[form]</body></html>",
        "<html><body>[form][plain][notice]</body></html>",
        "<html><body>[top][shop][foot]</body></html>",
    ),
    "blog": (
        "<div id=content class=site-content><div id=primary class=content-area><main id=main class=site-main>"
        "<article id=post-1 class='post type-post hentry' data-main><header class=entry-header><h1 class=entry-title>$s</h1>"
        "[byline]</header><div class=entry-content>[body][body][share][body]</div>[tags]</article>[turn][comments]</main></div>[side]</div>",
        "<div id=wrapper><div id=main class=column><div class=post data-main><h2 class=post-title>$s</h2>[byline]"
        "<div class=post-body>[body][ad][body]</div>[tags]</div>[turn][comments]</div>[side]</div>",
        "<main class=wrap><article class='article post' data-main><header><h2>$s</h2>[byline]</header><section class=post-content>[body][form][body]"
        "</section>[comments]</article>[related]</main>",
    ),
    "news": (
        "<main role=main>[crumbs]<article class=story data-main><h1 class=headline>$s</h1><p class=standfirst>$s</p>[byline][share]"
        "<div class='article__body story-body'>[body][ad][body][related][body]</div></article>[related][comments]</main>[side]",
        "<div class=container>[crumbs]<div class='row'><div class='col article-text' data-main><h1>$s</h1><div class=lead>$s</div>"
        "[body][form][body][share]</div>[side]</div>[comments]</div>",
        "<main data-main><h1>$s</h1>[body]<section><h2>$w</h2>[body]</section>[comments]</main>[side]",
    ),
    "simple": (
        "<section id=content><article data-main><header><h1>$s</h1></header>[body][body]</article>[comments]</section>",
        "<div class=container><article data-main><h2>$s</h2>[body]<h3>$w</h3>[body][body]</article>[comments][turn]</div>",
        "<section class=page><div class=entry><article data-main><h1>$s</h1>[byline][body][body]</article></div>[related]</section>",
        "<main><section><article data-main>[body]<h2>$s</h2>[body]</article></section>[comments]</main>",
    ),
    "wiki": (
        "<div id=content class=mw-body data-main><h1 id=firstHeading class=heading>$s</h1><div id=bodyContent class=text>[body]"
        "[toc]<h2>$w</h2>[body]<h2>$w</h2>[body]</div></div>[side]",
        "<div class=page-wrapper><div class=page-content data-main><h1>$s</h1>[toc][body]<h3>$w</h3>[body][tags]</div></div>",
    ),
    "manual": (
        "<div class=document>[toc]<div class=body role=main data-main><section id=intro><h1>$s</h1>[body]<section><h2>$w</h2>[body]"
        "</section></section></div>[turn]</div>",
        "<div class=layout>[side]<div class='markdown docs-content' data-main><h1>$s</h1>[body]<h2>$w</h2>[body]</div>[turn]</div>",
    ),
    "shop": (
        "<div id=product class=product>[crumbs]<div class='product-description description' data-main><h1>$s</h1>[body][body]</div>[form]"
        "<div id=reviews class='reviews comments' data-other><h2>$w</h2>[said][said]</div>[related]</div>",
    ),
    "plain": (
        "<div class=text data-main><p>$p<p>$p<p>$s<p>$p</div>", "<div data-main><h1>$s</h1><div>$p</div><div>$p</div><p>$s</p></div>",
        "<table data-main><tr><td><h1>$s</h1><p>$p</p><p>$p</p></td></tr></table>",
        "<div id=page><div id=text data-main><h2>$s</h2>[body][body]</div></div>",
        "<div data-main><p>$p</p>[body]</div>",
    ),
    "body": (
        "<p>$p</p>", "<p>$p</p><p>$p</p>", "<p>$s</p><p>$p</p>", "<p>$p</p><ul><li>$s</li><li>$s</li></ul>", "<ul><li>$w<li>$w<li>$w</ul><p>$p</p>",
        "<ol><li>$s</li><li>$p</li></ol>", "<ol><li>$s</li><li>$s</li><li>$w</li></ol><p>$s</p>", "<ul><li>$s</li></ul>", "<ul><li>$s</li><li>$w</li><li>$s</li></ul>",
        "<p>$s</p><ol class=list><li><p>$s</p></li><li><p>$s</p></li></ol>", "<h2>$w</h2><p>$p</p>",
        "<h3>$s</h3><p>$s</p><p>$p</p>", "<blockquote><p>$s</p></blockquote><p>$p</p>", "<pre>$s</pre><p>$s</p>",
        "<figure><img src=i><figcaption>$s</figcaption></figure><p>$p</p>", "<div class=paragraph>$p</div>", "<div><p>$p</p><p>$s</p></div>",
        "<table><tr><th>$w</th><th>$w</th></tr><tr><td>$w</td><td>$w</td></tr></table><p>$p</p>", "<dl><dt>$w</dt><dd>$s</dd></dl><p>$p</p>",
        "<p>$s <a href=x>$w</a> $p</p>", "<ul><li><a href=x>$w</a> $s</li><li>$s</li></ul><p>$p</p>", "<section><p>$p</p><p>$p</p></section>",
    ),
    "top": (
        "<header class=site-header role=banner data-other><div class=site-branding><h1 class=site-title><a href=/>$w</a></h1>"
        "<p class=site-description>$s</p></div>[menu]</header>",
        "<header data-other><h1>$w</h1><p>$s</p>[menu]</header>", "<header id=masthead class=header data-other><a class=logo href=/>$w</a>[menu][form]</header>",
        "<div id=header class=header data-other><div class=logo><a href=/>$w</a></div><div class=tagline>$s</div>[menu]</div>",
        "<div id=top class=banner data-other><h2>$w</h2><span>$s</span></div>[menu]", "[menu]",
        "<header class=blog-header data-other><h2 class=blog-title>$w</h2><p class='tagline lead'>$s</p></header>[menu]",
    ),
    "menu": (
        "<nav data-other><ul><li><a href=a>$w</a></li><li><a href=b>$w</a></li><li><a href=c>$w</a></li></ul></nav>",
        "<nav id=site-navigation class='main-navigation menu' data-other><ul><li class=menu-item><a href=a>$w</a><li class=menu-item><a href=b>$w</a></ul></nav>",
        "<div class='nav menu' data-other><a href=a>$w</a> <a href=b>$w</a> <a href=c>$w</a></div>",
        "<ul id=menu class=navbar data-other><li><a href=a>$w</a></li><li><a href=b>$w</a></li></ul>",
    ),
    "side": (
        "<aside id=secondary class='widget-area sidebar' data-other><section class=widget><h2 class=widget-title>$w</h2><ul><li><a href=a>$s</a></li>"
        "<li><a href=b>$s</a></li></ul></section><section class=widget><p>$s</p></section></aside>",
        "<div id=sidebar class=sidebar data-other><h3>$w</h3><p>$s</p><ul><li><a href=d>$s</a></li></ul></div>",
        "<aside data-other><h2>$w</h2><p>$p</p>[menu]</aside>", "<div class='column right' id=panel data-other><h3>$w</h3><ul><li><a href=a>$w</a></li></ul></div>",
    ),
    "foot": (
        "<footer data-other>$s</footer>", "<footer id=colophon class=site-footer data-other><div class=site-info><p>&copy; $w</p><a href=a>$w</a></div></footer>",
        "<div id=footer class=footer data-other><p>$s</p><ul><li><a href=f>$w</a></li></ul></div>", "<footer class=copyright data-other><p>$p</p></footer>",
        "<div class='bottom legal disclaimer' data-other><p>$p</p></div>",
    ),
    "comments": (
        "<section id=comments class=comments data-other><h2>$w</h2>[said][said]</section>",
        "<div id=comments class=comments-area data-other><h2 class=comments-title>$s</h2><ol class=comment-list><li class=comment>[said]</li>"
        "<li class=comment>[said]</li></ol><div id=respond class=comment-respond><h3>$w</h3><p>$s</p></div></div>",
        "<div class='responses discussion' data-other><h3>$w</h3>[said]</div>", "<div id=disqus_thread class=replies data-other>[said][said]</div>",
        "<section id=responses data-other><h3>$w</h3><p class=response>$s</p><p class=reply>$p</p></section>",
        "<section class=comments data-other><ol><li><p>$s</p></li><li><p>$p</p></li></ol>[form]</section>",
    ),
    "said": (
        "<div class=comment data-other><p>$s</p></div>", "<div class=comment-body data-other><div class=comment-author>$w</div><div class=comment-content><p>$p</p></div>"
        "<div class=reply><a href=r>$w</a></div></div>", "<article class=comment data-other><footer>$w</footer><p>$s</p><p>$p</p></article>",
        "<div class='review comment-text' data-other><b>$w</b><p>$p</p></div>",
    ),
    "ad": (
        "<div class=ad data-other>$s</div>", "<div class=advert data-other><a href=x>$s</a></div>", "<div class='ads sponsored' data-other><p>$s</p></div>",
        "<aside class='promo banner' data-other><p>$s</p></aside>", "<div id=ad-top class=advertisement data-other><span>$w</span> $p</div>",
    ),
    "notice": (
        "<div id=cookie-notice class='cookie banner' data-other><p>$s</p><button>$w</button></div>", "<div class='notice alert' role=alert data-other><p>$s</p></div>",
        "<div class='popup modal overlay' data-other><p>$s</p></div>", "<div class='consent gdpr' role=dialog data-other>$p <a href=p>$w</a></div>", "",
    ),
    "form": (
        "<form class=search data-other action=s><input name=q><select><option>$w<option>$w</select><button>$w</button></form>",
        "<form class='newsletter subscribe' data-other><p>$s</p><input name=e><button>$w</button></form>", "<form data-other><label>$w</label><input name=q></form>",
        "<div class='signup newsletter' data-other><h3>$w</h3><p>$s</p><form><input name=e><button>$w</button></form></div>",
    ),
    "related": (
        "<aside class=related data-other><h3>$w</h3><ul><li><a href=d>$s</a><li><a href=e>$s</a></ul></aside>",
        "<div class='related-posts recommended' data-other><h2>$w</h2><a href=d>$s</a><a href=e>$s</a></div>", "<aside data-other><p>$s</p></aside>",
        "<section class='more stories' data-other><h2>$w</h2><article><h3><a href=a>$s</a></h3><p>$s</p></article></section>",
    ),
    "share": ("<div class='share social' data-other><a href=q>$w</a> <a href=r>$w</a></div>", "<ul class=sharing data-other><li><a href=q>$w</a></li><li><a href=r>$w</a></li></ul>", ""),
    "byline": ("<div class=entry-meta data-other><span class=posted-on>$w</span> <a href=z>$w</a></div>", "<p class='byline meta' data-other>$w <a href=z>$w</a></p>", ""),
    "tags": ("<footer class=entry-footer data-other><a href=t>$w</a></footer>", "<div class='tags categories' data-other><a href=t>$w</a> <a href=u>$w</a></div>", ""),
    "turn": ("<nav class=post-navigation data-other><a href=p>$s</a><a href=n>$s</a></nav>", "<div class='pagination pager' data-other><a href=p>$w</a></div>", ""),
    "crumbs": ("<div class=breadcrumbs data-other><a href=a>$w</a> <a href=b>$w</a></div>", "<ol class=breadcrumb data-other><li><a href=a>$w</a></li><li>$w</li></ol>", ""),
    "toc": ("<div id=toc class=toc data-other><h2>$w</h2><ul><li><a href=1>$w</a></li><li><a href=2>$w</a></li></ul></div>",
            "<nav class='contents toctree' data-other><a href=1>$w</a><a href=2>$w</a></nav>", ""),
}


def put_together(rng: random.Random, part: str = "page") -> str:
    """One page, each of its parts in a random variant."""
    return re.sub(r"\[(\w+)\]", lambda m: put_together(rng, m[1]), rng.choice(PARTS[part]))
