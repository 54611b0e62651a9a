"""Templates for ordinary technical text, in which every scanner match is a false positive.

All data is synthetic: links, change logs, commands, code and log lines, filled with random letters and digits.
"""

VERSION = "<d1>.<d2>.<d1>"
DAY = "20<d2>-0<n1>-1<d1>"
PROJECT_URL = "https://<l6>.com/<l7>/<l5>-<l4>"

LINKS = (
    f"[<U1><l6>]({PROJECT_URL}/blob/main/<U7>.md)",
    f"([#<d4>]({PROJECT_URL}/pull/<d4>)) ([<h7>]({PROJECT_URL}/commit/<h40>))",
    f"{PROJECT_URL}/issues/<d3>#issuecomment-<d9>",
    f"{PROJECT_URL}/actions/runs/<d10>",
    f'<img src="{PROJECT_URL}/<d8>/<d9>-<h8>-<h4>-<h4>-<h4>-<h12>.png" alt="<U1><l7>" align="center">',
    '<a href="https://<l5>.readthedocs.io/en/v<d1>.<d1>/<l6>.html" target="_blank">',
    ".. image:: https://img.<l7>.io/badge/<l6>-<d1>.<d2>-blue.svg?style=flat&logo=<l6>",
    "https://www.<l7>.com/watch?v=<m11>&list=<m24>",
    "https://docs.<l6>.com/document/d/<m44>/edit",
    "https://doi.org/10.<d4>/s<d5>-<d3>-<d4>-<d1>",
    "https://<l5>.org/abs/<d4>.<d5>",
    "http://localhost:<d4>/<l5>/v<d1>/<l8>",
    "postgresql://user:password@localhost:<d4>/<l6>",
    "git@<l6>.com:<l7>/<l5><d1>.git",
)
CHANGE_LOGS = (
    f"## [{VERSION}]({PROJECT_URL}/compare/<d1>.<d1>.<d1>...<d1>.<d1>.<d1>) ({DAY})",
    f"[{VERSION}]: {PROJECT_URL}/compare/v{VERSION}...v{VERSION}",
    f"{VERSION} ({DAY})",
    f"<d1>.<d1>.<d1> ({DAY})",
    f"<d1>.<d1> ({DAY})",
    f"Release {VERSION} - {DAY}",
    f"<l7>>={VERSION},<<d1>.<d1> (<d1>.<d1>.<d1> - {VERSION})",
    "<l6> <d1>.<d1> <d1>.<d2> <d1>.<d2> <d1>.<d2>",
    "Copyright (c) 20<d2>-20<d2> <U1><l5> <U1><l7>",
    "fixes CVE-20<d2>-<d5> and GHSA-<m4>-<m4>-<m4>",
    "<U1><l6> <d2>(<d1>), pp. <d3>-<d3> (20<d2>).",
)
CODE = (
    "api_key = os.environ['<U6>_API_KEY']",
    'token = request.headers.get("<U1><l8>")',
    "key=lambda <l4>: <l4>[<d1>]",
    "sorted(<l5>, key=<l8>.<l3>)",
    "connect(user=<l4>, password=password, token=<l5>_token)",
    "def login(password: Optional[str] = None, token: <U1><l5><U1><l4>):",
    "auth=(<l4>, <l8>)",
    "auth = <U4><l4>Auth(<l4>)",
    "password = getpass.getpass()",
    "secret = self._<l6>_<l4>",
    "token: ${{ secrets.<U6>_TOKEN }}",
    "key = '<l4>_<l6>'",
    '{"key": "<l5>.<l3>.<l7>", "name": "<U1><l2><U1><l7>"}',
    '"password": "Enter your password"',
    ":param password: <U1><l7> <l2> <l5>",
    "Token: <l9> <l3> <l5>",
    "from <l6>.<l5><d1>.<l7> import <U1><l5><U1><l7><U1><l4>",
    "<l5>.<l3>.<l7>.<l3><U1><l4><U1><l6>=true",
    "mount /dev/sd<l1><d1> --device=/dev/<l4><d1>n<d1>",
    f"<l6>-{VERSION}-cp3<d2>-cp3<d2>-manylinux_2_<d2>_x86_64.whl",
    "<l6>://<l6>/<l4>-<l5>-<d1>b-v<d1>.<d1> hf_<l3>_<l8>_v<d1> sk-<l5>-<l8>-<d1>",
    "<U5>_<U7>_<U4>=<d1> CFLAGS='-O<d1>' --target=wasm<d2>-<l7>-<l7>",
    "<l4>[<d1>:<d2>:<d1>] <l3>::<l6> <d1>:<d1>:<d1>",
    "array([<d1>.<d8>, -<d1>.<d8>, <d2>.<d4> <d1>.<d3>])",
    "(<d3>, <d3>) <d4> <d4> <d3> | <d1> <d1> <d1> <d1> <d1>",
    "<l1> = <d1>.<d16>*<l1> - 0.<d16> + 0.<d15>",
    "seed=<d10>, limit=<d9>, mask=0x<H16>",
)
LOG_LINES = (
    f"{DAY} 1<d1>:<d2>:<d2>,<d3> INFO <l7>",
    f'"time": "{DAY}T0<d1>:<d2>:<d2>.<d6>Z"',
    "opens at 0<d1>:<d2>-1<d1>:<d2>, took <d2>.<d6> s",
    "Topic :: <U1><l2><U1><l7> :: <U1><l9>",
    "<object at 0x<h12>> pid <d7>",
)
ORDINARY_TEXTS = (*LINKS, *CHANGE_LOGS, *CODE, *LOG_LINES)
