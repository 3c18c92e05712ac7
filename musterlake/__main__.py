import sys

from musterlake.cli import main

sys.exit(main())
