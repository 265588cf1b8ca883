from crewledger.cli import main

raise SystemExit(main())
