import sys

from tallyflow.jobs import main

sys.exit(main())
