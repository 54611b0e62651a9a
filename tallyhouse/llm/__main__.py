from tallyhouse.cli import main

main(modules=["llm.jobs"])
