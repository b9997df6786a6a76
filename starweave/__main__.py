import sys

from starweave.cli import main

sys.exit(main())
