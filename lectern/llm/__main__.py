from lectern.llm.cli import main

main()
