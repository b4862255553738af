"""Run a logsieve job from the command line; see :mod:`logsieve.cli`."""

import sys

from logsieve.cli import main

sys.exit(main())
