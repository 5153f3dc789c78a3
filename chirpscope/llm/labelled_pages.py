"""Small made-up pages whose article text is marked with ``data-main``.

They show common layouts: with and without an article element, short and long paragraphs,
and adverts, notices, forms, link lists and reader comments around and inside the article.
"""

LABELLED_PAGES = (
    """<html><head><title>Bread</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/r">Recipes</a></li>
    <li><a href="/about">About us</a></li></ul></nav><div class="ad">Buy our new oven today.</div>
    <article data-main="1"><h1>Baking bread at home</h1><p>Flour, water, salt and time are all you need.</p>
    <p>Mix them.</p><p>Let the dough rest in a warm place until it has doubled in size, then fold it twice and shape it into
    a round loaf before the second rise begins.</p><p>Bake.</p></article><footer>&copy; Bread Daily. All rights reserved.
    </footer></body></html>""",
    """<body><header><a href="/">City News</a> <span>Weather: 12 degrees</span></header><div class="cookie-notice">We use
    cookies to improve this site. By going on you agree to their use as our policy describes it in detail.</div>
    <main><div data-main="1"><h1>Bridge opens early</h1><p>The new bridge over the river opened on Monday, two months before
    the date that the council had planned.</p><p>Drivers were pleased.</p></div><aside><h3>Most read</h3><ul><li><a href="/1">
    Market closes for a week</a></li><li><a href="/2">School wins prize</a></li></ul><p>Get the weekly letter from our
    editors with all stories of the week in one place.</p></aside></main><footer><p>City News, Main Street 1</p>
    <a href="/imprint">Imprint</a></footer></body>""",
    """<body><div id="menu"><a href="/a">Start</a> | <a href="/b">Archive</a></div><div class="post" data-main="1">
    <h2>A walk in the hills</h2><p>We set out at six.</p><p>The path was steep but dry, and from the top we could see the sea,
    the harbour and the islands behind it.</p><blockquote>Go early, or not at all.</blockquote></div>
    <div id="comments"><h3>Comments</h3><div class="comment"><p>I did this walk last year with my two children and we all
    loved the view from the top of the hill.</p></div><div class="comment"><p>Thanks!</p></div><form><label>Your name</label>
    <button>Send</button></form></div><div class="sidebar"><p>About me: I write about walks and maps.</p></div></body>""",
    """<body><table><tr><td><a href="/x">Products</a></td><td><a href="/y">Prices</a></td><td><a href="/z">Contact</a></td>
    </tr></table><div data-main="1"><p>Our workshop repairs clocks of every age. We clean the movement, replace worn parts and
    test each clock for a full week before it goes back to its owner.</p><p>Most repairs take about a month, and we tell you
    the price before we begin with any work on your clock.</p></div><div><a href="/terms">Terms</a> <a href="/privacy">
    Privacy</a></div></body>""",
    """<body><nav><a href="/en">English</a><a href="/de">Deutsch</a></nav><article><div data-main="1"><h1>How tides work</h1>
    <p>The moon pulls on the sea.</p><ul><li>High tide comes twice a day.</li><li>Low tide too.</li></ul></div>
    <div class="advert"><p>Sponsored: holidays by the sea for the whole family at half the usual price, only this week.</p>
    </div><div data-main="1"><p>The sun adds to it, so the highest tides come at full and new moon, when both pull in one
    line.</p></div><div class="share">Share this <a href="/t">here</a></div></article><section class="comments"><article>
    <p>Very clear, thank you for writing this up in such simple words for all of us.</p></article></section></body>""",
    """<body><div class="banner">Sale ends soon</div><article data-main="1"><h1>Short note.</h1><p><b>Short note.<br><p>Done.
    </p></article><footer>&copy; notes.example.com &middot; Written with care by people.</footer></body>""",
    """<body><nav><ul><li><a href="/p">p</a></li><li><a href="/q">q</a></li></ul></nav><div class="ad">One small line of an
    advert here.</div><article data-main="1"><h1>Only a heading</h1></article><footer>Imprint and contact.</footer></body>""",
    """<body><div class="header"><h1>The Garden Blog</h1><p>Notes on plants</p></div><div class="entry" data-main="1">
    <h2>Pruning roses</h2><p>Cut in late winter, above a bud that points away from the middle of the plant, and see the
    <a href="/tools">list of tools</a> first.</p><pre>late winter: cut\nspring: feed</pre></div><div class="related"><h3>Related
    posts</h3><ul><li><a href="/1">Planting bulbs in autumn</a></li></ul></div><form><p>Sign up for news about the garden and
    get a free guide to growing your own food.</p></form></body>""",
    """<body><div><p data-main="1">This page has no menu and no footer. It is one long paragraph of plain text that somebody
    wrote in a simple editor, and all of it is worth reading.</p></div></body>""",
    """<body><div><a href="/up">Up</a> <a href="/next">Next part</a></div><article data-main="1"><h1>Further reading</h1>
    <p><a href="/b1">The long history of maps</a></p><p>See <a href="/b2">the atlas of rivers</a>.</p><p><a href="/b3">Old
    charts</a> and <a href="/b4">new charts</a></p><p>All four are free.</p></article><div><a href="/login">Log in</a></div>
    </body>""",
    """<body data-main="1"><p>Hello there.</p><p>Plain page.</p></body>""",
)
