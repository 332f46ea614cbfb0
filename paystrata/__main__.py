import sys

from paystrata.cli import main

sys.exit(main())
