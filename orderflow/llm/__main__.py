from orderflow.llm.cli import main

main()
