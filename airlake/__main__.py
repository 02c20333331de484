import sys

from airlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
