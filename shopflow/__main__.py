"""``python -m shopflow JOB ...``: the batch, merge and stream jobs (see :mod:`shopflow.plans.jobs`)."""

import sys

from shopflow.plans.jobs import main

sys.exit(main())
