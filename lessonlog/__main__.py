"""``python -m lessonlog``: see ``lessonlog.cli``."""

import sys

from lessonlog.cli import main

sys.exit(main())
