from rebasket.cli import available_jobs, main

if __name__ == "__main__":
    main(jobs=available_jobs(["llm"]))
