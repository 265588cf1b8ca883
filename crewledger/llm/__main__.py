from crewledger.llm.cli import main

main()
