"""Long strings that look odd but are no secrets: paths, slugs, identifiers, numbers, filler.

They hold only letters, digits and ``+/_=-``, the characters of the runs that the scan for
secrets judges, so that a model learns how these characters stand in ordinary text.
"""

from __future__ import annotations

WRITTEN = """
/usr/bin/env /usr/lib/x86-64-linux-gnu /etc/ssh/sshd_config /opt/local/include /tmp/session-files
/home/alice/Documents/Projects/thesis-draft C/Windows/System32/drivers C/Users/Public/Desktop/Shortcuts
/Applications/Utilities/Terminal /Volumes/Backup/Photos/Summer-Holiday src/test/resources/fixtures/example-data
src/components/shared/ButtonGroup lib/python3/site-packages/numpy/core app/controllers/admin/users_controller
org/apache/commons/lang3/StringUtils com/company/project/service/CustomerService net/http/httputil/reverse_proxy
build/outputs/debug/bundle public/assets/javascript/jquery-min static/css/bootstrap-theme
docs/getting-started/installation-guide packages/frontend/dist/vendor /wiki/History_of_the_United_Kingdom
/wiki/List_of_countries_by_population /category/science-and-technology/page/12 /products/kitchen/knives-and-boards
/news/business/economy/interest-rates-rise-again /sports/football/premier-league/results
/opinion/columnists/why-we-should-vote /travel/hotels/new-york-city /blog/how-to-grow-tomatoes-in-small-gardens
/recipes/quick-and-easy-vegetable-soup /questions/tagged/javascript /watch/live/weather-forecast
ten-things-you-should-know-before-buying-a-house what-happened-next-will-surprise-you
frequently-asked-questions terms-and-conditions-of-sale once-in-a-lifetime/out-of-the-box
mother-in-law/father-in-law Monday/Wednesday/Friday January/February/March/April North-South/East-West
he/she/they/him/her/them yes/no/maybe/unknown input/output/error/warning/debug/info text/html/application/json
image/jpeg/video/mpeg/audio/ogg getElementById addEventListener setTimeoutHandler createDocumentFragment
toLowerCaseString isInstanceOfType NullPointerException IllegalArgumentException HttpServletRequestWrapper
SimpleDateFormatFactory DefaultConnectionManager ApplicationContextInitializer XmlParserConfiguration
get_current_user_name set_default_encoding test_that_empty_lists_are_equal __init__ __name__
max_number_of_retries number_of_observations_per_group DEFAULT_BUFFER_SIZE MAXIMUM_RETRY_COUNT
ENABLE_VERBOSE_LOGGING DATABASE_HOST_NAME PYTHON_VERSION_MAJOR HTTP_STATUS_NOT_FOUND GRAPHICS_KEYBOARD_JOYSTICK
THE-QUICK-GUIDE-TO-EVERYTHING FREE-SHIPPING-ON-ALL-ORDERS CHAPTER-FIVE/SECTION-TWO
width=device-width/height=auto lang=english page=next sort=price/order=ascending
zone/quiz/jazz/puzzle/lazy/fuzzy/wizard/oxygen/example/syntax/proxy/hybrid/rhythm/kayak/awkward/bookmark
equipment/adjust/object/subject/project/inject nachrichten/wirtschaft/aktuelle-entwicklungen
Bundesverfassungsgericht articulos/politica/elecciones-generales articles/culture/cinema-francais
""".split()
DATES = [f"/{year}{mark}{1 + year * 5 % 12:02}{mark}{1 + year * 7 % 28:02}/" for year in range(1990, 2031) for mark in "/-"]
NUMBERS = [f"{n * 7919 % 10000:04}{mark}{n * 104729 % 10000:04}" for n in range(1, 100) for mark in "/-"] + ["0123456789"]
FILLER = [2 * mark * (400 // len(mark)) for mark in ("_", "-", "=", "+", "/", "-=", "_-", "-+", "=/", "X", "x")]
ORDINARY = [*WRITTEN, *DATES, *NUMBERS, *FILLER]
