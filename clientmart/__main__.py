"""Package entry point for ``python -m clientmart`` or ``spark-submit clientmart/__main__.py``."""

import sys

from clientmart.cli import main

sys.exit(main())
