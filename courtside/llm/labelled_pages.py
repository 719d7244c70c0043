"""Labelled pages that the content extraction learns its weights from.

Each page has the outline of a common kind of site, with made-up text.  The
attribute ``data-main`` marks the element that holds the main text; whatever
of it isn't main text either (an advert, a list of tags) carries ``data-other``.
"""

LABELLED_PAGES = [
    # A blog with a widget column and comments.
    """<html><head><title>Notes</title><style>p{}</style><script>run()</script></head><body class="single has-sidebar">
<a class="skip-link screen-reader-text" href="#main">Skip to the content</a>
<header id="masthead" class="site-header"><div class="site-branding"><p class="site-title">Field notes</p><p class="site-description">Walks and weather</p></div>
<nav id="site-navigation" class="main-navigation menu"><ul class="nav-menu"><li class="menu-item"><a>Home page</a></li><li><a>About me</a></li></ul></nav></header>
<div id="page" class="site hfeed"><div id="primary" class="content-area"><main id="main" class="site-main" role="main" data-main>
<article class="post type-post hentry"><header class="entry-header"><h1 class="entry-title">Along the old canal</h1>
<div class="entry-meta post-meta byline" data-other>Posted by Ann on a Monday</div></header>
<div class="entry-content post-content"><p>The path begins behind the mill and follows the water for two hours.</p>
<blockquote><p>Nobody comes here in winter, said the keeper.</p></blockquote><ul><li>Bring boots and a map.</li><li>Start early in the day.</li></ul>
<figure class="wp-caption"><img><figcaption class="wp-caption-text">The lock in the morning light.</figcaption></figure>
<div class="sharedaddy share social sharing" data-other>Share this on your page</div><p>After the bridge it climbs slowly to the village.</p></div>
<footer class="entry-footer post-footer" data-other><span class="cat-links tags tag-links categories">Filed under walks and rivers</span></footer></article>
<div id="comments" class="comments-area comments" data-other><h2 class="comments-title">Three thoughts on this</h2><ol class="comment-list"><li class="comment"><article class="comment-body">
<p>I liked this very much and will go there soon with my family.</p></article></li></ol><div id="respond" class="comment-respond comment-form reply"><form><p>Leave a reply here</p><label>Your name</label><textarea></textarea><button>Send it now</button></form></div></div>
</main></div><aside id="secondary" class="widget-area sidebar widget" role="complementary"><section class="widget widget_recent_entries"><h2 class="widget-title">Recent posts</h2><ul><li>Up the hill</li><li>Down the hill</li></ul></section></aside></div>
<footer id="colophon" class="site-footer" role="contentinfo"><div class="site-info copyright">Proudly made by hand in spring</div></footer></body></html>""",
    # A news site with adverts, a newsletter box and related stories.
    """<html><body><div class="cookie-notice cookie-banner cookies consent gdpr notice" role="dialog"><p>We use cookies to make this site better.</p><button>Accept them all</button></div>
<div class="ad ads advert advertisement adsbygoogle banner-ad ad-slot">Buy the best shoes in town today</div>
<header role="banner" class="header page-header"><div class="logo brand">The Daily Lantern</div><nav class="nav navbar navigation topnav" role="navigation"><ul><li><a>World news</a></li><li><a>Local sport</a></li></ul></nav></header>
<div class="breadcrumb breadcrumbs"><a>Home</a> <a>Local</a></div>
<div class="container wrapper layout"><div class="story-body article-body article-content" itemprop="articleBody" data-main><h1 class="headline title">Council opens a new library</h1>
<h2 class="subtitle standfirst">Readers queued from early morning.</h2><p class="lead">The doors opened at nine and the hall filled quickly.</p>
<aside class="pullquote related-inline" data-other>Read more about the council</aside>
<div class="ad" data-other>Cheap flights to the sun this week</div><div class="section"><p>It cost less than planned, the mayor said.</p></div>
<div class="newsletter subscribe signup promo" data-other><form>Get our letter by mail<input></form></div>
<table><tr><th>Floor</th><td>Books and maps</td></tr><tr><th>Cellar</th><td>Old newspapers</td></tr></table><p>More rooms follow next year.</p></div>
<section class="related recommended more-stories read-next teaser-list"><h3>More stories</h3><article class="teaser card"><h4>Bridge closed for repairs again</h4></article></section>
<div class="sponsored promoted promotion outbrain taboola">Doctors hate this one simple trick</div></div>
<footer class="footer"><p class="legal disclaimer copyright">All rights reserved by the publisher</p><ul class="footer-links"><li>Terms of use</li></ul></footer>
<div class="modal popup overlay paywall">Subscribe now to read without limits</div></body></html>""",
    # A wiki.
    """<html><body><div id="siteNotice" class="sitenotice banner alert">Please give to our yearly appeal</div><div id="content" class="mw-body" data-main><h1 id="firstHeading" class="firstHeading">River otter</h1>
<div id="mw-content-text" class="mw-body-content mw-parser-output"><p>The river otter is a mammal that lives near water.</p><div id="toc" class="toc" data-other><ul><li>Its habits</li><li>Its food</li></ul></div>
<h2>Habits<span class="mw-editsection" data-other>edit this part</span></h2><p>It sleeps by day and swims by night.</p><dl><dt>Holt</dt><dd>The den of an otter.</dd></dl><pre>otter = fish + river</pre>
<div class="navbox" data-other>Other mammals of rivers and lakes</div></div><div id="catlinks" class="catlinks" data-other>Mammals of rivers</div></div>
<div id="mw-panel" class="portal sidebar-left"><ul><li><a>Main page</a></li><li><a>Random article</a></li></ul></div><div id="footer" role="contentinfo">This page was last changed on Friday</div></body></html>""",
    # An old site without telling names.
    """<html><body><table><tr><td><a>Home</a><br><a>Links</a></td></tr></table><div><div data-main><h1>How to mend a kettle</h1><p>Let it cool and take off the lid.</p><div>Then look at the seal.</div><p>Put it back when it is clean and boil some water.</p></div></div>
<div><a>Back to the top</a></div><div>Visitors so far: many</div><form><select><option>English</option></select></form><noscript>Please turn on scripts</noscript></body></html>""",
    # A question page and a shop page.
    """<html><body><div id="sidebar" class="sidebar side-bar"><div class="search search-form" role="search"><form>Search this site<input></form></div><div class="menu sidemenu dropdown-menu">All of our topics</div></div>
<div class="content main-content page-content" id="main-content" data-main><article><h1>Why is the sky blue</h1><section><p>Air scatters blue light more than red light.</p></section></article></div>
<div class="pagination pager nav-links post-navigation">Older posts and newer posts</div><div id="disqus_thread" class="discussion comment-section replies">Great answer, thank you so much for it</div>
<div class="author-bio about-author">Tom writes about light</div><div class="toolbar tools actions buttons">Print or mail this</div><div class="social-links follow-us">Follow us on the net</div></body></html>""",
    """<html><body><header><div class="topbar announcement">Free delivery over the holidays</div><nav><a>Lamps</a> <a>Chairs</a></nav></header><main data-main><article><header><h1>A lamp that lasts</h1></header><p>It is made of brass and glass.</p></article>
<section class="reviews user-comments comments-list feedback" data-other><h2>What buyers say</h2><p>A fine lamp that I would buy again any day.</p></section></main><aside>You may also like this chair</aside><footer>Our shop is open all week</footer></body></html>""",
    # A magazine and a forum, with the same parts under other names.
    """<html><body><nav><ul><li><a>Film</a></li><li><a>Music</a></li></ul></nav><form>Find a film<input></form><div class="menu-items mobile-menu">All sections of this paper</div><div class="cookie-consent">This site needs cookies</div>
<div class="ad-unit">A car for everyone</div><div class="advert-spot advert-wide">Win a holiday</div><div class="banner-image">Big sale now on</div><div class="two-column columns left-column" data-main><div class="panel post-list"><h1>Ten films for autumn</h1>
<div class="share-list social-icons" data-other>Share this list</div><p>The first is a quiet film about a lake.</p><div class="related-posts related-articles" data-other>More about lakes</div><p>The last is loud.</p>
<div class="newsletter-form newsletter-signup" data-other>Our letter comes on Sundays</div></div></div><div class="sidebar-right sidebar-inner">Most read this week</div><div class="widget-recent">Today in music</div>
<div class="comment-wrap comment-entry">I have seen them all twice</div><div class="footer-widgets footer-bottom">Contact and imprint</div><div class="sponsor sponsored-content">Paid for by a bank</div><div class="promo-banner">Two for one</div></body></html>""",
    """<html><body><nav>Boards</nav><div class="navigation-strip nav-line">Boards and members</div><div class="alert-message notice-message">The board moves on Sunday</div><div class="breadcrumb-nav">Boards and tools</div><div class="post first" data-main><p>My saw is blunt and I need advice.</p></div>
<form>Write an answer</form><div class="login-form login">Sign in to write</div><div class="popup-window modal-dialog">Join us today</div><footer>Rules of the board</footer></body></html>""",
]
