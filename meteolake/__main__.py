from meteolake.plans.cli import main

main()
